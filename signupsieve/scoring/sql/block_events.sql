-- Every event that marks a user as fraud.
SELECT * FROM (
    SELECT header.user_id, event_timestamp, 'softblock' AS reason
    FROM softblocks
    WHERE user_softblock_change_type = 'softblocked'
    UNION ALL
    SELECT header.user_id, event_timestamp, 'phone_verify'
    FROM flags
    WHERE flag_type = 'restrict_all_access_phone_verify' AND lower(change_type) = 'added'
)
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
