-- The scored users that each entry of the value lists matches, and how many of them are blocked.
-- uses: registration_base
WITH tested AS (
    SELECT
        user_id,
        is_softblocked_tf,
        unnest([
            'common_domain', 'disposable_domain', 'risky_zip', 'risky_email_nums',
            'risky_first_name', 'low_risk_state', 'hour_state'
        ]) AS list_name,
        unnest([
            email_domain, email_domain, zip, email_nums, first_name, state_name, state_name
        ]) AS entry
    FROM registration_base
)
SELECT
    list_name,
    entry,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (is_softblocked_tf = 1) AS blocked_users,
    blocked_users / nullif(users, 0) AS block_rate
FROM rule_lists
LEFT JOIN tested USING (list_name, entry)
WHERE list_name IN (
    'common_domain', 'disposable_domain', 'risky_zip', 'risky_email_nums', 'risky_first_name',
    'low_risk_state', 'hour_state'
)
GROUP BY list_name, entry
