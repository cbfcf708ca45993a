-- Blocks within an hour, a day and a week, per week of first registration.
-- uses: labelled_signups
WITH delays AS (
    SELECT
        CAST(timezone('UTC', min(event_timestamp)) AS DATE) AS first_day,
        epoch_us(min(blocked_at)) - epoch_us(min(event_timestamp)) AS micros,
        if(micros < 0, 0, micros) / 3600e6 AS hours
    FROM labelled_signups
    GROUP BY user_id
)
SELECT
    first_day - dayofweek(first_day)::INT AS registration_week,
    count(*) AS users,
    count(*) FILTER (hours <= 1) AS within_hour,
    count(*) FILTER (hours <= 24) AS within_day,
    count(*) FILTER (hours <= 168) AS within_week,
    count(hours) AS ever_blocked,
    median(hours) AS median_hours
FROM delays
GROUP BY registration_week
