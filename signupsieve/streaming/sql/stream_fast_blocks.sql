-- Softblocks within 24 hours of a registration of their user.
-- uses: signups, block_events
SELECT DISTINCT
    user_id,
    signups.event_timestamp AS registered_at,
    block_events.event_timestamp AS blocked_at,
    (epoch_us(blocked_at) - epoch_us(registered_at)) // 1000000 AS delay_seconds
FROM signups
JOIN block_events USING (user_id)
WHERE reason = 'softblock' AND blocked_at BETWEEN registered_at AND registered_at + INTERVAL 24 HOUR
