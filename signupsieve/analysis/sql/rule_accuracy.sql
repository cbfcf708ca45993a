-- Confusion counts, precision, recall and lift per rule.
-- uses: rule_catalogue, rule_outcomes
SELECT
    rule_number,
    count(*) FILTER (fires AND blocked) AS fired_blocked,
    count(*) FILTER (fires AND NOT blocked) AS fired_clean,
    count(*) FILTER (NOT fires AND blocked) AS silent_blocked,
    count(*) FILTER (NOT fires AND NOT blocked) AS silent_clean,
    avg(blocked::INT) FILTER (fires) AS precision_rate,
    avg(fires::INT) FILTER (blocked) AS recall_rate,
    precision_rate / nullif(avg(blocked::INT), 0) AS lift
FROM rule_catalogue
LEFT JOIN rule_outcomes USING (rule_number)
GROUP BY rule_number
