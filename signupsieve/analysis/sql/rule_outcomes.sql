-- One row per base row and rule, fired or not.
-- uses: scored_signups
SELECT *, rule_number IN fired AS fires
FROM (
    SELECT
        registration_week, score, fired, is_softblocked_tf = 1 AS blocked,
        unnest(range(1, 23))::INT AS rule_number
    FROM scored_signups
)
