-- Time from each user's first registration to the first login.
-- uses: signups, successful_logins
WITH first_logins AS (
    SELECT * FROM successful_logins
    QUALIFY event_timestamp = min(event_timestamp) OVER (PARTITION BY user_id)
)
SELECT
    user_id,
    min(signups.event_timestamp) AS registered_at,
    min(first_logins.event_timestamp) AS first_login_at,
    trunc((epoch_us(first_login_at) - epoch_us(registered_at)) / 1000)::BIGINT AS delay_ms,
    (count(ou_captcha_session_id) > 0)::INT AS captcha_exists
FROM signups
LEFT JOIN first_logins USING (user_id)
GROUP BY user_id
