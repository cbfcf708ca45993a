-- One-hour windows, starting every quarter of an hour, with at least five users on one address.
-- uses: signups
SELECT
    ip_address,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT user_id) AS accounts,
    count(DISTINCT device_id) AS devices
FROM (
    SELECT
        *,
        to_timestamp(900 * (floor(epoch_us(event_timestamp) / 900e6) - unnest(range(4))))
            AS window_start
    FROM signups
)
WHERE ip_address NOT IN ('', ' ', 'nan', 'NaN', '0.0.0.0')
GROUP BY ip_address, window_start
HAVING accounts >= 5
