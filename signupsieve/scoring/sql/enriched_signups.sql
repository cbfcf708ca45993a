-- The base rows, and three features that are parsed along with them.
-- uses: window_signups, active_users, user_locations, listed_domain_users, blocked_users
-- uses: latest_login, device_account_counts, fraud_ip_addresses, fraud_devices, bouncing_users
SELECT DISTINCT
    user_id, registration_day, registration_week, user_agent, state_name, zip, origin, ip_address,
    firewall_bot_score, device_id, first_name, signup_method, device_is_blacklisted,
    email_verified, username AS email, app_version, app_build, device_type, iphone_type, os,
    os_type, os_version, lang, registration_day AS registration_date, registration_hour,
    length_email_handle, email_handle, email_domain, top_level_domain, email_nums,
    count_email_nums,
    (lower(origin) IN ('ipod', 'ipad', 'web_desktop') IS TRUE)::INT AS risky_origin,
    sb_email_handle, added_profile_pic, count_accounts,
    (email_domain IS NOT NULL)::INT AS disposable_domain_test,
    (ip_address IN (FROM fraud_ip_addresses) IS TRUE)::INT AS is_fraud_ip_address,
    (device_id IN (FROM fraud_devices) IS TRUE)::INT AS is_fraud_device_id,
    (user_id IN (SELECT user_id FROM bouncing_users))::INT AS emails_are_bouncing,
    if(reason IS NULL, 'not_softblocked', 'softblocked') AS is_softblocked,
    (reason IS NOT NULL)::INT AS is_softblocked_tf,
    ua_part1, is_emulator, length_email_handle_bin
FROM window_signups
JOIN active_users USING (user_id)
LEFT JOIN user_locations USING (user_id)
LEFT JOIN listed_domain_users USING (user_id)
LEFT JOIN blocked_users USING (user_id)
LEFT JOIN (SELECT user_id, device_is_blacklisted FROM latest_login) USING (user_id)
LEFT JOIN device_account_counts USING (device_id)
