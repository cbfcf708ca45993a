-- The final score beside its repaired version.
-- uses: final_scores
SELECT
    user_id, registration_day, registration_hour, registration_week, layer1_score, risk_score,
    corrected_drift_points, corrected_score
FROM final_scores
