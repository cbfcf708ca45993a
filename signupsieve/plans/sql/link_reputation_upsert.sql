-- Accounts and softblocked accounts per device and address, as one load of everything gives them.
-- uses: link_uses
SELECT
    link_type,
    link_value,
    count(DISTINCT user_id) AS accounts,
    count(DISTINCT user_id) FILTER (is_softblocked) AS softblocked_accounts,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen
FROM link_uses
GROUP BY ALL
