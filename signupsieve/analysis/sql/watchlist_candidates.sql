-- Values with at least five users and at least twice the usual fraud rate.
-- uses: registration_base
WITH overall AS (
    SELECT
        count(DISTINCT user_id) AS everybody,
        count(DISTINCT user_id) FILTER (is_softblocked_tf = 1) AS all_blocked
    FROM registration_base
),
counted AS (
    SELECT
        'risky_' || field AS list_name,
        entry,
        count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (is_softblocked_tf = 1) AS blocked_users
    FROM (UNPIVOT registration_base ON zip, first_name, email_nums INTO NAME field VALUE entry)
    WHERE entry <> ''
    GROUP BY ALL
)
SELECT
    *,
    blocked_users / users / (SELECT all_blocked / everybody FROM overall) AS lift,
    EXISTS (
        SELECT 1 FROM rule_lists AS known
        WHERE known.list_name = counted.list_name AND known.entry = counted.entry
    ) AS is_listed
FROM counted
WHERE users >= 5 AND blocked_users > 0
  AND blocked_users * (SELECT everybody FROM overall)
      >= 2 * users * (SELECT all_blocked FROM overall)
