-- The sign-ups of the 90 days, each with the hourly run that scores it.
-- uses: window_signups
SELECT
    *,
    timezone('UTC', registration_day + to_hours(registration_hour + 1)) AS known_before,
    registration_day + (registration_hour = 23)::INT AS active_until,
    active_until - 365 AS active_from
FROM window_signups
WHERE event_timestamp < TIMESTAMPTZ '2024-01-31 00:00:00+00'
