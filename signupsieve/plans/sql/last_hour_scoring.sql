-- The 90-day run's rows from the last hour on.
-- uses: rule_scoring_job
SELECT
    TIMESTAMPTZ '2024-01-31 00:00:00+00' AS run_instant,
    user_id, registration_day, registration_hour, email, score, risk_score, risk_rules_triggered
FROM rule_scoring_job
WHERE registration_day + to_hours(registration_hour) >= TIMESTAMP '2024-01-30 23:00:00'
