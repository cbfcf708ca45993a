-- Score, rules, linked users, logins and open flags of every user who scores 200 or more.
-- uses: final_scores, rule_hits, linked_users, block_events, successful_logins
WITH cases AS (
    SELECT user_id, max(risk_score) AS risk_score, max(is_softblocked_tf) AS is_softblocked_tf
    FROM final_scores
    GROUP BY user_id
    HAVING max(risk_score) >= 200
),
rules AS (
    SELECT user_id, list(DISTINCT rule_number ORDER BY rule_number) AS numbers
    FROM rule_hits
    GROUP BY user_id
),
neighbours AS (
    SELECT
        user_id,
        list(neighbour ORDER BY neighbour) AS others,
        count(*) FILTER (neighbour IN (SELECT user_id FROM block_events WHERE reason = 'softblock'))
            AS softblocked
    FROM linked_users
    WHERE neighbour <> user_id
    GROUP BY user_id
),
sessions AS (
    SELECT
        user_id, count(DISTINCT event_timestamp) AS times, count(DISTINCT ip_address) AS addresses,
        max(event_timestamp) AS last_login_at
    FROM successful_logins
    GROUP BY user_id
),
standing AS (
    SELECT user_id, list(flag_type ORDER BY flag_type) AS kinds
    FROM (
        SELECT header.user_id, flag_type, lower(change_type) AS change
        FROM flags
        WHERE event_timestamp IS NOT NULL AND flag_type IS NOT NULL AND change IN ('added', 'removed')
        QUALIFY row_number() OVER (
            PARTITION BY header.user_id, flag_type ORDER BY event_timestamp DESC, change) = 1
    )
    WHERE change = 'added'
    GROUP BY user_id
)
SELECT
    cases.*,
    coalesce(numbers, []) AS rule_numbers,
    coalesce(others, []) AS linked_users,
    coalesce(softblocked, 0) AS linked_softblocked,
    coalesce(times, 0) AS login_count,
    coalesce(addresses, 0) AS login_addresses,
    last_login_at,
    coalesce(kinds, []) AS open_flags
FROM cases
LEFT JOIN rules USING (user_id)
LEFT JOIN neighbours USING (user_id)
LEFT JOIN sessions USING (user_id)
LEFT JOIN standing USING (user_id)
