-- Each day's ten highest-scoring users who are not blocked.
-- uses: final_scores
SELECT
    registration_day,
    row_number() OVER (PARTITION BY registration_day ORDER BY max(risk_score) DESC, user_id)::INT
        AS queue_position,
    user_id,
    max(risk_score) AS risk_score
FROM final_scores
WHERE is_softblocked_tf = 0
GROUP BY registration_day, user_id
QUALIFY queue_position <= 10
