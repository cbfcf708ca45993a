-- Blocked instants, grouped by the lift that follows them.
WITH instants AS (
    SELECT
        header.user_id,
        event_timestamp,
        bool_or(user_softblock_change_type = 'softblocked') AS blocks
    FROM softblocks
    WHERE header.user_id IS NOT NULL AND event_timestamp IS NOT NULL
      AND user_softblock_change_type IN ('softblocked', 'unsoftblocked')
    GROUP BY ALL
)
SELECT
    imposed.user_id,
    min(imposed.event_timestamp) AS blocked_from,
    lifted.event_timestamp AS blocked_until,
    lifted.event_timestamp IS NULL AS is_current,
    count(*) AS block_events
FROM (FROM instants WHERE blocks) AS imposed
ASOF LEFT JOIN (FROM instants WHERE NOT blocks) AS lifted
  ON lifted.user_id = imposed.user_id AND imposed.event_timestamp < lifted.event_timestamp
GROUP BY imposed.user_id, lifted.event_timestamp
