-- Parsed user agent of every registration.
-- uses: parsed_registrations
SELECT
    user_id, event_timestamp, user_agent, app_version, app_build, device_type, iphone_type, os,
    os_type, os_version, lang, ua_part1, is_emulator
FROM parsed_registrations
