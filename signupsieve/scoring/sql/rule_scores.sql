-- Score, signature and band name of each base row.
-- uses: scored_signups
SELECT user_id, registration_day, registration_hour, score, rules_triggered, score_bin
FROM scored_signups
