-- Number, name and weight of each rule.
SELECT * FROM (VALUES
    (1, 'prev_blocked_email_handle', 200),
    (2, 'uncommon_domain', 10),
    (3, 'disposable_domain', 100),
    (4, 'bot_score_bucket', -25),
    (5, 'is_emulator', 25),
    (6, 'origin', 50),
    (7, 'likely_invalid_email', 100),
    (8, 'zip', 100),
    (9, 'signup_method', 10),
    (10, 'registration_hour', 10),
    (11, 'email_nums', 100),
    (12, 'count_email_nums', 200),
    (13, 'state_name', -50),
    (14, 'emails_are_bouncing', 200),
    (15, 'is_fraud_device_id', 200),
    (16, 'is_fraud_ip_address', 200),
    (17, 'fraud_ip_reg_hour', -200),
    (18, 'state_name_reg_hour', -200),
    (19, 'origin_fraud_ip', -50),
    (20, 'risky_first_name', 50),
    (21, 'fraud_dev_bot_reg_hr', 100),
    (22, 'device_linked_ge_15_accts', 200)
) AS rules (rule_number, name, weight)
