-- The final scores with the exported text columns.
-- uses: final_scores
SELECT user_id, risk_score, coalesce(COLUMNS(* EXCLUDE (user_id, risk_score))::VARCHAR, 'None')
FROM (
    SELECT
        user_id, risk_score, risk_scores, registration_day, registration_week, registration_date,
        registration_hour, score_bin, ua_part1, user_agent, state_name, zip, firewall_bot_score,
        first_name,
        CASE device_is_blacklisted WHEN true THEN 'True' WHEN false THEN 'False' END
            AS device_is_blacklisted,
        email, app_version, app_build, device_type, iphone_type, os, os_type, os_version, lang,
        email_handle, email_domain, email_nums, sb_email_handle
    FROM final_scores
)
