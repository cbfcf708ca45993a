-- Daily hits of the four rules that need only the sign-up.
-- uses: stream_registration_ingest
SELECT
    registration_day,
    rule,
    count(*) AS signups,
    count(*) FILTER (fires) AS fired,
    fired / count(*) AS fire_rate
FROM (
    SELECT
        registration_day,
        unnest(['bot_score_bucket', 'origin', 'signup_method', 'registration_hour']) AS rule,
        unnest([
            coalesce(firewall_bot_score, -1) NOT BETWEEN 0 AND 90,
            regexp_full_match(lower(origin), '(?s)web.*|ipod|ipad|unknown'),
            signup_method = 'email',
            hour(timezone('UTC', event_timestamp)) NOT BETWEEN 1 AND 16
        ]) AS fires
    FROM stream_registration_ingest
)
GROUP BY registration_day, rule
