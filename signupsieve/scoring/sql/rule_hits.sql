-- One row per base row and fired rule.
-- uses: scored_signups
SELECT user_id, registration_day, registration_hour, unnest(fired)::INT AS rule_number
FROM scored_signups
