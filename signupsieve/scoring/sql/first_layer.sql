-- All columns after cleaning, gibberish and the two first-layer rules. The band before them stays
-- as banded_score.
-- uses: rule_scoring_job, address_texts as rated_texts, text_gibberish
WITH whole AS (
    SELECT text, round_even(gibberish, 0)::INT AS points FROM text_gibberish
),
rated AS (
    SELECT
        scored.*,
        risk_score AS banded_score,
        coalesce(of_email.points, 0) AS classify_email_score,
        coalesce(of_handle.points, 0) AS classify_handle_score,
        coalesce(of_domain.points, 0) AS classify_domain_score,
        (classify_handle_score BETWEEN 92 AND 99)::INT AS classify_handle_score_rule,
        rule_signup_method * rule_state_name * rule_is_fraud_device_id * rule_fraud_ip_reg_hour
            AS rule_signup_state_dev_ip_hour
    FROM rule_scoring_job AS scored
    LEFT JOIN whole AS of_email ON of_email.text = coalesce(email, 'None')
    LEFT JOIN whole AS of_handle ON of_handle.text = email_handle
    LEFT JOIN whole AS of_domain ON of_domain.text = email_domain
)
SELECT * REPLACE (
    if(coalesce(ip_address, ' ') IN (' ', 'nan', 'NaN'), '0.0.0.0', ip_address) AS ip_address,
    coalesce(length_email_handle, 0) AS length_email_handle,
    coalesce(email, 'None') AS email,
    risk_score + 75 * classify_handle_score_rule + 100 * rule_signup_state_dev_ip_hour
        AS risk_score,
    risk_rules_triggered
        || repeat(', classify_handle_score', classify_handle_score_rule)
        || repeat(', rule_signup_state_dev_ip_hour', rule_signup_state_dev_ip_hour)
        AS risk_rules_triggered
)
FROM rated
