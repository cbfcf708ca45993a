-- Flags, scores, signatures, features and base columns of each base row.
-- uses: scored_signups
SELECT
    (1 IN fired)::INT AS rule_prev_blocked_email_handle,
    (2 IN fired)::INT AS rule_uncommon_domain,
    (3 IN fired)::INT AS rule_disposable_domain,
    (4 IN fired)::INT AS rule_bot_score_bucket,
    (5 IN fired)::INT AS rule_is_emulator,
    (6 IN fired OR 19 IN fired)::INT AS rule_origin,
    (7 IN fired)::INT AS rule_likely_invalid_email,
    (8 IN fired)::INT AS rule_zip,
    (9 IN fired)::INT AS rule_signup_method,
    (10 IN fired)::INT AS rule_registration_hour,
    (11 IN fired)::INT AS rule_email_nums,
    (12 IN fired)::INT AS rule_count_email_nums,
    (13 IN fired OR 18 IN fired)::INT AS rule_state_name,
    0 AS rule_emails_are_bouncing,
    (15 IN fired)::INT AS rule_is_fraud_device_id,
    (16 IN fired)::INT AS rule_is_fraud_ip_address,
    (17 IN fired)::INT AS rule_fraud_ip_reg_hour,
    (18 IN fired)::INT AS rule_state_name_reg_hour,
    (19 IN fired)::INT AS rule_origin_fraud_ip,
    is_combo::INT AS rule_low_risk_rules_triggered,
    (20 IN fired)::INT AS rule_risky_first_name,
    (21 IN fired)::INT AS rule_fraud_dev_bot_reg_hr,
    (22 IN fired)::INT AS rule_device_linked_ge_15_accts,
    if(is_combo, 200, risk_score) AS risk_score,
    if(is_combo, 200, score) AS risk_scores,
    array_to_string(
        tags[:19] || [if(is_combo, 'rule_low_risk_rules_triggered', ''), tags[20]] || slots[21:],
        ','
    ) || ',' AS risk_rules_triggered,
    score_bin, rules_triggered, score, ua_part1, is_two_names, prev_blocked_email_handle,
    uncommon_domain, likely_invalid_email, disposable_domain, bot_score_bucket, is_emulator,
    length_email_handle_bin, first_name_spec_char, user_id, registration_day, registration_week,
    user_agent, state_name, zip, origin, ip_address, firewall_bot_score, device_id, first_name,
    signup_method, device_is_blacklisted, email_verified, email, app_version, app_build,
    device_type, iphone_type, os, os_type, os_version, lang, registration_date, registration_hour,
    length_email_handle, email_handle, email_domain, top_level_domain, email_nums,
    count_email_nums, risky_origin, sb_email_handle, added_profile_pic, count_accounts,
    disposable_domain_test, is_fraud_ip_address, is_fraud_device_id, emails_are_bouncing,
    is_softblocked, is_softblocked_tf,
    if(is_combo, score - 200, 0) AS final_score
FROM (
    SELECT
        *,
        [if(slot = '', '', 'rule_' || slot) FOR slot IN slots] AS tags,
        rules_triggered IN (SELECT entry FROM rule_lists WHERE list_name = 'low_risk_combo')
            AS is_combo
    FROM scored_signups
)
