-- Known fraud per band of the final rule-based score.
-- uses: final_scores
WITH edges AS (
    SELECT unnest([-100, -50] || range(0, 201, 25) || range(250, 1051, 50)) AS edge
)
SELECT
    edge::VARCHAR AS risk_score,
    count(*) FILTER (is_softblocked_tf = 0) AS not_softblocked,
    count(*) FILTER (is_softblocked_tf = 1) AS softblocked,
    100 * softblocked / count(*) AS is_softblocked_rate,
    count(*) AS total_count,
    100 * count(*) / sum(count(*)) OVER () AS percent_of_total
FROM final_scores
ASOF JOIN edges ON final_scores.risk_score > edge
WHERE final_scores.risk_score <= 2000
GROUP BY edge
ORDER BY edge
