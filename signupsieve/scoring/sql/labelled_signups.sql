-- Sign-ups with the times of their user's first block of any kind and first softblock.
-- uses: signups, block_events
SELECT *, blocked_at IS NOT NULL AS is_blocked, softblocked_at IS NOT NULL AS is_softblocked
FROM signups
LEFT JOIN (
    SELECT
        user_id,
        min(event_timestamp) AS blocked_at,
        min(event_timestamp) FILTER (reason = 'softblock') AS softblocked_at
    FROM block_events
    GROUP BY user_id
) USING (user_id)
