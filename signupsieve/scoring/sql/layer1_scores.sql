-- Cleaned sign-ups after the first-layer rules.
-- uses: first_layer
SELECT
    user_id, registration_day, registration_hour, ip_address, email, email_handle, email_domain,
    length_email_handle, classify_email_score, classify_handle_score, classify_domain_score,
    classify_handle_score_rule, rule_signup_state_dev_ip_hour, risk_rules_triggered, risk_score
FROM first_layer
