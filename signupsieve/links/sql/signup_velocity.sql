-- Uses of the same link in the hour and the day up to each use.
-- uses: link_uses
SELECT
    * EXCLUDE (is_softblocked),
    count(*) OVER (by_time RANGE 3599999999 PRECEDING) AS last_hour,
    count(*) OVER (by_time RANGE 86399999999 PRECEDING) AS last_day
FROM link_uses
WINDOW by_time AS (PARTITION BY link_type, link_value ORDER BY epoch_us(event_timestamp))
