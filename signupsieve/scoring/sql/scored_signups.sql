-- The base rows with features, fired rules, score and band.
-- uses: enriched_signups, judged_signups
SELECT * FROM judged_signups
