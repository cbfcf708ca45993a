-- Devices with at least fifteen users, and when the fifteenth came.
-- uses: signups
SELECT device_id, count(*) AS count_accounts, list(arrived ORDER BY arrived)[15] AS reached_at
FROM (SELECT device_id, user_id, min(event_timestamp) AS arrived FROM signups GROUP BY ALL)
WHERE device_id IS NOT NULL
GROUP BY device_id
HAVING count(*) >= 15
