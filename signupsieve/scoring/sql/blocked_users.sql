-- Blocked users by reason and handle of their contact address.
-- uses: signups, block_events
SELECT
    user_id,
    reason,
    nullif(regexp_extract(email, '^[a-zA-Z0-9_.+-]+'), '') AS sb_email_handle,
    max(block_events.event_timestamp) AS max_ts
FROM signups
JOIN block_events USING (user_id)
GROUP BY ALL
