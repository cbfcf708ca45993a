-- What the rules read of each sign-up of a relation timed_signups, using only events before its
-- known_before and activity from its active_from to its active_until.
-- uses: labelled_signups, parsed_registrations, activity, user_locations
WITH history AS (
    SELECT *, nullif(regexp_extract(email, '^[a-zA-Z0-9_.+-]+'), '') AS contact_handle
    FROM labelled_signups
),
listed AS (
    SELECT * FROM parsed_registrations WHERE login_domain IN (SELECT domain FROM domain_list)
)
SELECT DISTINCT
    s.known_before, s.user_id, s.registration_day, s.registration_hour, s.user_agent, s.origin,
    s.ip_address, s.firewall_bot_score, s.device_id, s.first_name, s.signup_method,
    s.email_verified, s.username AS email, s.email_handle, s.email_nums, s.count_email_nums,
    s.added_profile_pic, s.is_emulator, home.zip, home.state_name,
    listed.login_domain AS email_domain,
    blocked.contact_handle AS sb_email_handle,
    (blocked.user_id IS NOT NULL)::INT AS is_softblocked_tf,
    (
        SELECT nullif(count(DISTINCT h.user_id), 0) FROM history AS h
        WHERE h.device_id = s.device_id AND h.event_timestamp < s.known_before
    ) AS count_accounts,
    EXISTS (
        SELECT 1 FROM history AS h
        WHERE h.device_id = s.device_id
          AND h.event_timestamp < s.known_before AND h.softblocked_at < s.known_before
    )::INT AS is_fraud_device_id,
    EXISTS (
        SELECT 1 FROM history AS h
        WHERE h.ip_address = s.ip_address
          AND h.event_timestamp < s.known_before AND h.softblocked_at < s.known_before
    )::INT AS is_fraud_ip_address,
    EXISTS (
        SELECT 1 FROM flags AS f
        WHERE f.header.user_id = s.user_id AND f.event_timestamp < s.known_before
          AND f.flag_type IN ('emails_are_bouncing', 'bouncing_email')
    )::INT AS emails_are_bouncing
FROM timed_signups AS s
LEFT JOIN user_locations AS home ON home.user_id = s.user_id
LEFT JOIN listed ON listed.user_id = s.user_id AND listed.event_timestamp < s.known_before
LEFT JOIN history AS blocked
  ON blocked.user_id = s.user_id
 AND blocked.event_timestamp < s.known_before AND blocked.blocked_at < s.known_before
WHERE EXISTS (
    SELECT 1 FROM activity AS a
    WHERE a.user_id = s.user_id AND a.activity_date BETWEEN s.active_from AND s.active_until
)
