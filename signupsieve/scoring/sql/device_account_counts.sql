-- Accounts ever registered per device.
SELECT header.device_id, count(DISTINCT header.user_id) AS count_accounts
FROM registrations
WHERE event_timestamp IS NOT NULL AND header.device_id IS NOT NULL
GROUP BY ALL
