-- The 41-column base of the scoring.
-- uses: enriched_signups
SELECT * EXCLUDE (ua_part1, is_emulator, length_email_handle_bin) FROM enriched_signups
