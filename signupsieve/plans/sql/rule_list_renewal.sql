-- What renewing the watch lists from the sign-ups of 2023 would change for those of 2024.
-- uses: scored_signups
WITH teaching AS (
    SELECT user_id, is_softblocked_tf, zip, first_name, email_nums
    FROM scored_signups
    WHERE registration_day < DATE '2024-01-01'
),
counted AS (
    SELECT
        'risky_' || field AS list_name,
        entry,
        count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (is_softblocked_tf = 1)
            * (SELECT count(DISTINCT user_id) FROM teaching) AS observed,
        users * (SELECT count(DISTINCT user_id) FROM teaching WHERE is_softblocked_tf = 1) AS usual
    FROM (UNPIVOT teaching ON zip, first_name, email_nums INTO NAME field VALUE entry)
    WHERE entry <> ''
    GROUP BY field, entry
),
changes AS (
    SELECT unnest([list_name, 'all']) AS scenario, list_name, entry, if(is_listed, -1, 1) AS sign
    FROM counted
    LEFT JOIN (SELECT DISTINCT *, true AS is_listed FROM rule_lists) USING (list_name, entry)
    WHERE users >= 5 AND usual > 0 AND if(is_listed, observed < usual, observed >= 2 * usual)
),
scenarios AS (
    SELECT unnest(['current', 'risky_zip', 'risky_first_name', 'risky_email_nums', 'all']) AS scenario
),
judged AS (
    SELECT
        s.scenario,
        is_softblocked_tf,
        score >= 200 AS was_flagged,
        score + coalesce(100 * z.sign, 0) + coalesce(50 * n.sign, 0) + coalesce(100 * d.sign, 0)
            >= 200 AS is_flagged
    FROM scored_signups
    CROSS JOIN scenarios AS s
    LEFT JOIN changes AS z ON z.scenario = s.scenario AND z.list_name = 'risky_zip' AND z.entry = zip
    LEFT JOIN changes AS n
        ON n.scenario = s.scenario AND n.list_name = 'risky_first_name' AND n.entry = first_name
    LEFT JOIN changes AS d
        ON d.scenario = s.scenario AND d.list_name = 'risky_email_nums' AND d.entry = email_nums
    WHERE registration_day >= DATE '2024-01-01'
)
SELECT
    s.scenario,
    (SELECT count(*) FROM changes WHERE scenario = s.scenario AND sign > 0) AS entries_added,
    (SELECT count(*) FROM changes WHERE scenario = s.scenario AND sign < 0) AS entries_dropped,
    count(is_flagged) AS judged_rows,
    count(*) FILTER (is_flagged) AS flagged,
    count(*) FILTER (is_flagged AND is_softblocked_tf = 1) AS caught,
    count(*) FILTER (is_flagged AND NOT was_flagged) AS newly_flagged,
    count(*) FILTER (was_flagged AND NOT is_flagged) AS no_longer_flagged
FROM scenarios AS s LEFT JOIN judged USING (scenario)
GROUP BY s.scenario
