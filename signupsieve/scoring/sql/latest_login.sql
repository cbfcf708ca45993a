-- The most recent login per user. Its details break ties.
-- uses: successful_logins
SELECT DISTINCT ON (user_id)
    user_id, event_timestamp AS last_login_at, login_source, device_is_blacklisted,
    ou_captcha_session_id, ip_address
FROM successful_logins
ORDER BY
    event_timestamp DESC, device_is_blacklisted DESC NULLS LAST, ip_address DESC NULLS LAST,
    login_source DESC NULLS LAST, ou_captcha_session_id DESC NULLS LAST
