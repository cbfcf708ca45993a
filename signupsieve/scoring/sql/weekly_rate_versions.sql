-- Weekly fire rates twice: as published, and with the bounce flag and borrowed counts repaired.
-- uses: flag_values, first_layer
WITH counted AS (
    SELECT registration_week, rule, count(*) - sum(is_set) AS n0, sum(is_set) AS n1
    FROM flag_values
    GROUP BY ALL
),
versions AS (
    SELECT false AS repaired, own.registration_week, own.rule, own.n0, lender.n1
    FROM counted AS own
    JOIN counted AS lender
      ON lender.registration_week = own.registration_week
     AND lender.rule = CASE own.rule
            WHEN 'rule_disposable_domain' THEN 'rule_uncommon_domain'
            WHEN 'rule_is_emulator' THEN 'rule_bot_score_bucket'
            ELSE own.rule
        END
    UNION ALL
    SELECT true, * FROM counted WHERE rule <> 'rule_emails_are_bouncing'
    UNION ALL
    SELECT
        true, registration_week, 'rule_emails_are_bouncing', sum(1 - emails_are_bouncing),
        sum(emails_are_bouncing)
    FROM first_layer
    GROUP BY registration_week
),
rated AS (
    SELECT
        * REPLACE (n0::BIGINT AS n0, n1::BIGINT AS n1),
        (n0 + n1)::BIGINT AS total,
        n1 / nullif(total, 0) AS sb_rate
    FROM versions
),
lagged AS (
    SELECT
        *,
        lag(sb_rate) OVER weeks AS prev_wk_sb_rate,
        last_value(sb_rate IGNORE NULLS)
            OVER (weeks ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer,
        last_value(sb_rate IGNORE NULLS)
            OVER (weeks ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS older
    FROM rated
    WINDOW weeks AS (PARTITION BY repaired, rule ORDER BY registration_week)
)
SELECT * EXCLUDE (newer, older), nullif(newer / older - 1, 'NaN'::DOUBLE) AS sb_rate_pct_chg
FROM lagged
