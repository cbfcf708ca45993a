-- Counts of all, repeated and faulty rows per raw source.
WITH events AS (
    SELECT 'registrations' AS source_table, header.*, * EXCLUDE (header) FROM registrations
    UNION ALL BY NAME
    SELECT 'logins' AS source_table, header.*, * EXCLUDE (header) FROM logins
    UNION ALL BY NAME
    SELECT 'profile_pics' AS source_table, header.*, * EXCLUDE (header) FROM profile_pics
    UNION ALL BY NAME
    SELECT 'softblocks' AS source_table, header.*, * EXCLUDE (header) FROM softblocks
    UNION ALL BY NAME
    SELECT 'flags' AS source_table, header.*, * EXCLUDE (header) FROM flags
),
with_text_ids (source_table, content, user_id, bad_time) AS (
    SELECT 'active_metrics', to_json(active_metrics), user_id, activity_date_pacific_time IS NULL
    FROM active_metrics
    UNION ALL
    SELECT 'user_zip', to_json(user_zip), user_id, false FROM user_zip
),
judged (source_table, content, bad_key, bad_time) AS (
    SELECT source_table, to_json(events), user_id IS NULL, event_timestamp IS NULL FROM events
    UNION ALL
    SELECT
        source_table,
        content,
        try_cast(trim(user_id) AS BIGINT) IS NULL
            OR NOT regexp_full_match(user_id, ' *[+-]?[0-9]+ *'),
        bad_time
    FROM with_text_ids
    UNION ALL
    SELECT 'zip_state', to_json(zip_state), zip IS NULL, false FROM zip_state
    UNION ALL
    SELECT 'domain_list', to_json(domain_list), domain IS NULL, false FROM domain_list
)
SELECT
    source_table,
    count(content) AS row_count,
    row_count - count(DISTINCT content) AS repeated_rows,
    count(*) FILTER (bad_key) AS bad_key_rows,
    count(*) FILTER (bad_time) AS bad_time_rows,
    count(*) FILTER (bad_key OR bad_time) AS quarantined_rows,
    row_count - quarantined_rows AS accepted_rows
FROM unnest([
    'registrations', 'logins', 'profile_pics', 'softblocks', 'flags', 'active_metrics', 'user_zip',
    'zip_state', 'domain_list'
]) AS sources (source_table)
LEFT JOIN judged USING (source_table)
GROUP BY source_table
