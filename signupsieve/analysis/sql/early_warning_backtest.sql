-- Per week and cut-off, how well each user's first hourly score foretold a block within 14 days.
-- uses: hourly_score_backfill, block_events
WITH firsts AS (
    SELECT * FROM hourly_score_backfill
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY run_instant, score DESC) = 1
),
followed AS (
    SELECT
        registration_day - dayofweek(registration_day)::INT AS registration_week,
        score,
        (epoch_us(blocked_at) - epoch_us(run_instant)) / 36e8 AS lead_hours
    FROM firsts
    LEFT JOIN (SELECT user_id, min(event_timestamp) AS blocked_at FROM block_events GROUP BY ALL)
        USING (user_id)
    WHERE is_softblocked_tf = 0 AND run_instant <= TIMESTAMPTZ '2024-01-17 00:00:00+00'
)
SELECT
    registration_week,
    cutoff,
    count(*) AS users,
    count(*) FILTER (lead_hours < 336) AS later_blocked,
    count(*) FILTER (score >= cutoff) AS flagged,
    count(*) FILTER (lead_hours < 336 AND score >= cutoff) AS caught,
    caught / nullif(flagged, 0) AS precision_rate,
    caught / nullif(later_blocked, 0) AS recall_rate,
    median(lead_hours) FILTER (lead_hours < 336 AND score >= cutoff) AS median_lead_hours
FROM followed, (VALUES (100), (200), (300), (400)) AS cutoffs (cutoff)
GROUP BY registration_week, cutoff
