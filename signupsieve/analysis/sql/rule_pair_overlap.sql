-- Joint hits and correlation of every two rules.
-- uses: rule_catalogue, rule_outcomes
WITH pairs AS (
    SELECT rule_number, unnest(range(rule_number + 1, 23))::INT AS rule_b FROM rule_catalogue
),
outcomes AS (
    SELECT rule_number AS rule_a, rule_b, fires AS a, rule_b IN fired AS b, blocked
    FROM pairs
    LEFT JOIN rule_outcomes USING (rule_number)
)
SELECT
    rule_a,
    rule_b,
    count(*) FILTER (a) AS fired_a,
    count(*) FILTER (b) AS fired_b,
    count(*) FILTER (a AND b) AS fired_both,
    count(*) FILTER (a AND b AND blocked) AS blocked_both,
    fired_both / nullif(count(*) FILTER (a OR b), 0) AS overlap,
    nullif(corr(a::INT, b::INT), 'NaN'::DOUBLE) AS correlation
FROM outcomes
GROUP BY rule_a, rule_b
