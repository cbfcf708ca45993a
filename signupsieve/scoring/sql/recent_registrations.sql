-- The window's registrations of active users.
-- uses: window_signups, active_users
SELECT
    user_id, event_timestamp, registration_day, registration_week, registration_hour,
    added_profile_pic
FROM window_signups
JOIN active_users USING (user_id)
