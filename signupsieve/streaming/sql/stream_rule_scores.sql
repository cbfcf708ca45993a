-- The rule scores that the batch job gives.
-- uses: rule_scoring_job
SELECT user_id, registration_day, registration_hour, email, score, risk_score, risk_rules_triggered
FROM rule_scoring_job
