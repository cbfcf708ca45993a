-- Each user's latest login with the state of the device.
-- uses: latest_login
SELECT user_id, last_login_at, device_is_blacklisted, ip_address FROM latest_login
