-- Users and fraud rate per normalised mail domain.
-- uses: labelled_signups
WITH spellings (origin, domain, user_id, is_blocked, event_timestamp) AS (
    SELECT 'signup', username[strpos(username, '@') + 1:], user_id, is_blocked, event_timestamp
    FROM labelled_signups
    WHERE contains(username, '@')
    UNION ALL
    SELECT 'domain_list', domain, NULL, NULL, NULL FROM domain_list
    UNION ALL
    SELECT list_name, entry, NULL, NULL, NULL FROM rule_lists WHERE list_name = 'disposable_domain'
)
SELECT
    translate(trim(domain, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS email_domain,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (is_blocked) AS blocked_users,
    blocked_users / users AS block_rate,
    min(event_timestamp) AS first_seen,
    bool_or(origin = 'domain_list') AS is_listed,
    bool_or(origin = 'disposable_domain') AS is_disposable
FROM spellings
WHERE email_domain <> ''
GROUP BY email_domain
HAVING users > 0
