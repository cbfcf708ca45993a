-- Users whose mail was ever flagged as bouncing.
SELECT header.user_id, max(flag_type) AS flag_type
FROM flags
WHERE header.user_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND flag_type IN ('emails_are_bouncing', 'bouncing_email')
GROUP BY ALL
