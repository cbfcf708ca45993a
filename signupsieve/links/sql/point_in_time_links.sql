-- What other users had done on the device and the address strictly before each sign-up.
-- uses: labelled_signups
SELECT
    *,
    (
        SELECT count(DISTINCT other.user_id) FROM labelled_signups AS other
        WHERE other.device_id = own.device_id AND other.user_id <> own.user_id
          AND other.event_timestamp < own.event_timestamp
    ) AS prior_device_accounts,
    EXISTS (
        SELECT 1 FROM labelled_signups AS other
        WHERE other.device_id = own.device_id AND other.user_id <> own.user_id
          AND other.event_timestamp < own.event_timestamp
          AND other.softblocked_at < own.event_timestamp
    )::INT AS device_known_fraud,
    EXISTS (
        SELECT 1 FROM labelled_signups AS other
        WHERE other.ip_address = own.ip_address AND other.user_id <> own.user_id
          AND other.event_timestamp < own.event_timestamp
          AND other.softblocked_at < own.event_timestamp
    )::INT AS ip_known_fraud
FROM (SELECT DISTINCT user_id, event_timestamp, device_id, ip_address FROM labelled_signups) AS own
