-- Scores when the first 16 slots are compared with the low-risk combinations.
-- uses: scored_signups, score_bands
WITH compared AS (
    SELECT
        user_id, registration_day, registration_hour, score, signature,
        (signature IN (SELECT entry FROM rule_lists WHERE list_name = 'low_risk_combo'))::INT
            AS rule_low_risk_rules_triggered
    FROM scored_signups
),
overridden AS (
    SELECT
        *,
        rule_low_risk_rules_triggered * (score - 200) AS final_score,
        score - final_score AS risk_scores
    FROM compared
)
SELECT overridden.*, risk_score
FROM overridden
LEFT JOIN score_bands ON score_bands.score = risk_scores
