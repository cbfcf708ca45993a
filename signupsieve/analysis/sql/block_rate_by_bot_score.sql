-- Fraud rate per ten points of bot score, for rates from 10 to 90 and at least five rows.
-- uses: labelled_signups
SELECT * FROM (
    SELECT
        firewall_bot_score - firewall_bot_score % 10 AS bucket,
        count(*) FILTER (NOT is_blocked) AS not_softblocked,
        count(*) FILTER (is_blocked) AS softblocked,
        100 * softblocked / count(*) AS is_softblocked_rate,
        count(*) AS total_count,
        100 * count(*) / sum(count(*)) OVER () AS percent_of_total
    FROM (SELECT DISTINCT * FROM labelled_signups)
    WHERE firewall_bot_score IS NOT NULL
    GROUP BY bucket
)
WHERE is_softblocked_rate BETWEEN 10 AND 90 AND total_count >= 5
ORDER BY bucket
