-- First-layer rows with the drift of their week, as published and repaired.
-- uses: first_layer, weekly_rate_versions
WITH steps AS (
    SELECT
        *,
        if(sb_rate_pct_chg BETWEEN 1e-2 AND 99e-2, 25, 0) - if(sb_rate_pct_chg < 0, 25, 0) AS points
    FROM weekly_rate_versions
),
weeks AS (
    SELECT
        registration_week,
        (sum(points) FILTER (NOT repaired))::INT AS drift_points,
        (sum(points) FILTER (repaired))::INT AS corrected_drift_points
    FROM steps
    GROUP BY ALL
)
SELECT
    * REPLACE (coalesce(risk_score + drift_points, 0) AS risk_score),
    risk_score AS layer1_score,
    coalesce(risk_score + corrected_drift_points, 0) AS corrected_score
FROM first_layer
JOIN weeks USING (registration_week)
