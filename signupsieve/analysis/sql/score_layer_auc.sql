-- Area under the ROC curve per layer, from the blocked rows' mid-ranks.
-- uses: final_scores
WITH scores AS (
    SELECT
        is_softblocked_tf = 1 AS blocked,
        unnest(['raw', 'banded', 'layer1', 'layer2']) AS layer,
        coalesce(unnest([score, banded_score, layer1_score, risk_score]), 0) AS points
    FROM final_scores
),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM scores
    WINDOW ascending AS (PARTITION BY layer ORDER BY points)
)
SELECT
    layer,
    count(*) FILTER (blocked) AS blocked_rows,
    count(*) FILTER (NOT blocked) AS clean_rows,
    (sum(mid_rank) FILTER (blocked) - blocked_rows * (blocked_rows + 1) / 2)
        / nullif(blocked_rows * clean_rows, 0) AS auc
FROM unnest(['raw', 'banded', 'layer1', 'layer2']) AS layers (layer)
LEFT JOIN ranked USING (layer)
GROUP BY layer
