-- The distinct days on which a user with a readable id was active.
SELECT DISTINCT * FROM (
    SELECT try_cast(trim(user_id) AS BIGINT) AS user_id, activity_date_pacific_time AS activity_date
    FROM active_metrics
    WHERE metric_name = 'Active User' AND regexp_full_match(user_id, ' *[+-]?[0-9]+ *')
)
WHERE user_id IS NOT NULL AND activity_date IS NOT NULL
