-- Runs of at least three sign-ups on one link, none more than 30 minutes after the one before.
-- uses: link_uses
WITH marked AS (
    SELECT
        *,
        coalesce(
            epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER by_time > 1800000000,
            true
        ) AS opens
    FROM link_uses
    WHERE link_value NOT IN ('', ' ', 'nan', 'NaN', '0.0.0.0', '0000000000000000')
    WINDOW by_time AS (PARTITION BY link_type, link_value ORDER BY event_timestamp)
),
numbered AS (
    SELECT
        *,
        sum(opens::INT) OVER (PARTITION BY link_type, link_value ORDER BY event_timestamp) AS run
    FROM marked
)
SELECT
    link_type,
    link_value,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS signups,
    count(*) FILTER (is_softblocked) AS softblocked_signups
FROM numbered
GROUP BY link_type, link_value, run
HAVING signups >= 3
