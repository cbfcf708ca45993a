-- What is flagged at a score of 200 without each rule.
-- uses: rule_catalogue, rule_outcomes
SELECT
    rule_number,
    count(*) FILTER (reduced >= 200) AS flagged,
    count(*) FILTER (reduced >= 200 AND blocked) AS caught,
    count(*) FILTER (reduced >= 200 AND score < 200) AS newly_flagged,
    count(*) FILTER (reduced < 200 AND score >= 200) AS no_longer_flagged
FROM (
    SELECT *, score - weight * fires::INT AS reduced
    FROM rule_catalogue
    LEFT JOIN rule_outcomes USING (rule_number)
)
GROUP BY rule_number
