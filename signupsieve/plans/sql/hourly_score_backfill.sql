-- Every hour's scores from what was known at its end.
-- uses: hourly_signups as timed_signups, signups_as_known as enriched_signups, judged_signups
SELECT
    known_before AS run_instant, user_id, registration_day, registration_hour, email,
    count_accounts, is_softblocked_tf, score,
    if(
        rules_triggered IN (SELECT entry FROM rule_lists WHERE list_name = 'low_risk_combo'),
        200,
        risk_score
    ) AS risk_score,
    rules_triggered
FROM judged_signups
