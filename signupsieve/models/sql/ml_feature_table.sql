-- The numeric features of each scored row, and the label.
-- uses: final_scores
SELECT
    user_id,
    registration_day,
    COLUMNS(lambda name: name LIKE 'rule\_%' ESCAPE '\' AND name NOT LIKE '%state_dev_ip_hour'),
    risk_score, is_two_names, prev_blocked_email_handle, uncommon_domain, likely_invalid_email,
    disposable_domain, bot_score_bucket, is_emulator,
    coalesce(firewall_bot_score, 0)::DOUBLE AS firewall_bot_score,
    registration_hour::DOUBLE AS registration_hour,
    count_email_nums, is_fraud_device_id, classify_handle_score, classify_handle_score_rule,
    rule_signup_state_dev_ip_hour, is_softblocked_tf
FROM final_scores
