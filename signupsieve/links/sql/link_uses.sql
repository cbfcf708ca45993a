-- The distinct uses of devices and addresses.
-- uses: labelled_signups
SELECT DISTINCT * FROM (
    SELECT
        unnest(['device', 'ip']) AS link_type, unnest([device_id, ip_address]) AS link_value,
        user_id, event_timestamp, is_softblocked
    FROM labelled_signups
)
WHERE link_value IS NOT NULL
