-- Parsed registrations, marked if a picture came with them.
-- uses: parsed_registrations
SELECT
    *,
    EXISTS (
        SELECT 1 FROM profile_pics AS pic
        WHERE pic.header.user_id = signup.user_id AND pic.event_timestamp = signup.event_timestamp
    )::INT AS added_profile_pic
FROM parsed_registrations AS signup
