-- Registrations with a user and a time, with the header flattened.
SELECT header.*, * EXCLUDE (header)
FROM registrations
WHERE header.user_id IS NOT NULL AND event_timestamp IS NOT NULL
