-- One row per first-layer row and monitored flag, with the flag's place in the published order.
-- uses: first_layer
WITH ordered AS (
    SELECT unnest(flags) AS rule, generate_subscripts(flags, 1) AS place
    FROM (SELECT [
        'classify_handle_score_rule', 'rule_prev_blocked_email_handle', 'rule_uncommon_domain',
        'rule_disposable_domain', 'rule_bot_score_bucket', 'rule_is_emulator', 'rule_origin',
        'rule_likely_invalid_email', 'rule_zip', 'rule_signup_method', 'rule_registration_hour',
        'rule_email_nums', 'rule_count_email_nums', 'rule_state_name', 'rule_emails_are_bouncing',
        'rule_is_fraud_device_id', 'rule_is_fraud_ip_address', 'rule_fraud_ip_reg_hour',
        'rule_state_name_reg_hour', 'rule_origin_fraud_ip', 'rule_low_risk_rules_triggered',
        'rule_risky_first_name', 'rule_signup_state_dev_ip_hour', 'rule_fraud_dev_bot_reg_hr',
        'rule_device_linked_ge_15_accts'
    ] AS flags)
)
SELECT *
FROM (
    UNPIVOT (SELECT registration_day, registration_week, COLUMNS('^rule_|_rule$') FROM first_layer)
    ON COLUMNS('^rule_|_rule$') INTO NAME rule VALUE is_set
)
JOIN ordered USING (rule)
