-- Risk after ten iterations of averaging over links.
-- uses: labelled_signups, link_uses
WITH RECURSIVE members AS (
    SELECT DISTINCT link_type, link_value, user_id FROM link_uses
),
risks (iteration, user_id, label, risk) AS (
    SELECT DISTINCT 0, user_id, is_softblocked::INT, is_softblocked::DOUBLE FROM labelled_signups
    UNION ALL
    SELECT iteration + 1, user_id, label, (label + coalesce(avg(link_risk), label)) / 2
    FROM (
        SELECT
            risks.*,
            if(link_type IS NULL, NULL, avg(risk) OVER (PARTITION BY link_type, link_value))
                AS link_risk
        FROM risks
        LEFT JOIN members USING (user_id)
        WHERE iteration < 10
    )
    GROUP BY iteration, user_id, label
)
SELECT user_id, label, risk FROM risks WHERE iteration = 10
