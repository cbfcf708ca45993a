-- Users, blocked users and emulator users per app version, per system and in all.
-- uses: parsed_registrations, block_events
SELECT
    CASE grouping(os_type, app_version) WHEN 0 THEN 'version' WHEN 1 THEN 'system' ELSE 'all' END
        AS grain,
    os_type,
    app_version,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (is_blocked) AS blocked_users,
    count(DISTINCT user_id) FILTER (is_emulator = 1) AS emulator_users,
    blocked_users / users AS block_rate
FROM (
    SELECT *, user_id IN (SELECT user_id FROM block_events) AS is_blocked FROM parsed_registrations
)
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ROLLUP (os_type, app_version)
HAVING users > 0
