-- Login addresses that reach one mailbox, where at least two users have registered with it.
-- uses: labelled_signups
WITH addresses AS (
    SELECT
        *,
        replace(regexp_extract(spelling, '^[^+@]*'), '.', '') AS owner,
        regexp_extract(spelling, '(?s)@(.*)', 1) AS host
    FROM (
        SELECT
            *,
            translate(
                trim(username, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS spelling
        FROM labelled_signups
    )
)
SELECT
    owner || '@' || host AS mailbox,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (is_blocked) AS blocked_users,
    count(DISTINCT user_id) FILTER (regexp_matches(spelling, '^[^@]*[+]')) AS tagged_users,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen
FROM addresses
WHERE owner <> '' AND host <> ''
GROUP BY mailbox
HAVING users >= 2
