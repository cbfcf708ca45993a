-- All 111 columns of the published final scores.
-- uses: final_scores, weekly_rate_changes
SELECT * EXCLUDE (banded_score, drift_points, corrected_drift_points, layer1_score, corrected_score)
FROM final_scores
JOIN weekly_rate_changes USING (registration_week)
