-- Band and band name of every score that the rules can reach. Scores from -50 to -26 have none.
WITH bands (low, high, risk_score, score_bin) AS (
    VALUES (-3000, -51, -50, 'lt-50'), (-25, 0, 0, '0-n25'), (1, 25, 25, '0-25'),
        (501, 3000, 501, 'gt501')
    UNION ALL
    SELECT top - 24, top, top, (top - 24) || '-' || top FROM range(50, 501, 25) AS tops (top)
)
SELECT unnest(generate_series(low, high))::INT AS score, risk_score::INT AS risk_score, score_bin
FROM bands
