-- Parsed mail addresses of every registration.
-- uses: parsed_registrations
SELECT
    user_id, event_timestamp, username, email_handle, length_email_handle,
    length_email_handle_bin, top_level_domain, email_nums, count_email_nums
FROM parsed_registrations
