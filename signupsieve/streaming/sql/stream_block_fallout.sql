-- Memberships whose link another user first tainted at or after the member joined it.
-- uses: link_uses, block_events
WITH members AS (
    SELECT user_id, link_type, link_value, min(event_timestamp) AS joined_at
    FROM link_uses
    GROUP BY ALL
),
taints AS (
    SELECT
        link_type, link_value, user_id AS tainted_by,
        min(greatest(joined_at, event_timestamp)) AS tainted_at
    FROM members JOIN block_events USING (user_id)
    WHERE reason = 'softblock'
    GROUP BY ALL
)
SELECT members.*, tainted_at, tainted_by
FROM members JOIN taints USING (link_type, link_value)
WHERE tainted_by <> user_id
QUALIFY tainted_at >= joined_at AND row_number() OVER (
    PARTITION BY user_id, link_type, link_value ORDER BY tainted_at, tainted_by) = 1
