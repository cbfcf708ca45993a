-- Each feature's values per week against those of all earlier weeks, by total variation distance.
-- uses: ml_feature_table
WITH cells AS (
    SELECT
        registration_day - dayofweek(registration_day)::INT AS registration_week,
        feature,
        value,
        count(*) AS n
    FROM (
        UNPIVOT ml_feature_table
        ON COLUMNS(
            * EXCLUDE (user_id, registration_day, rule_signup_state_dev_ip_hour, is_softblocked_tf)
        )
        INTO NAME feature VALUE value
    )
    GROUP BY ALL
),
paired AS (
    SELECT
        weeks.registration_week,
        feature,
        value,
        sum(IF(cells.registration_week = weeks.registration_week, n, 0)) AS now,
        sum(IF(cells.registration_week < weeks.registration_week, n, 0)) AS earlier
    FROM (SELECT DISTINCT registration_week FROM cells) AS weeks
    JOIN cells ON cells.registration_week <= weeks.registration_week
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        now / sum(now) OVER week AS share,
        earlier / nullif(sum(earlier) OVER week, 0) AS earlier_share
    FROM paired
    WINDOW week AS (PARTITION BY registration_week, feature)
)
SELECT
    registration_week,
    feature,
    sum(now)::BIGINT AS scored_rows,
    sum(value * share) AS mean_value,
    sum(value * earlier_share) AS earlier_mean,
    sum(abs(share - earlier_share)) / 2 AS shift
FROM shares
GROUP BY ALL
