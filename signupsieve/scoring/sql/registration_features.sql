-- Features of each base row.
-- uses: scored_signups
SELECT
    user_id, registration_day, registration_hour, first_name, email, email_domain,
    sb_email_handle, firewall_bot_score, ua_part1, is_two_names, prev_blocked_email_handle,
    uncommon_domain, likely_invalid_email, disposable_domain, bot_score_bucket, is_emulator,
    length_email_handle_bin, first_name_spec_char
FROM scored_signups
