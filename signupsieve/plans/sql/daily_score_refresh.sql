-- Each user's greatest score on the previous day and today.
-- uses: daily_signups as timed_signups, signups_as_known as enriched_signups, judged_signups
SELECT
    user_id,
    max(score) FILTER (isfinite(known_before)) AS old_score,
    max(score) FILTER (isinf(known_before)) AS new_score,
    CASE
        WHEN old_score = new_score THEN 'unchanged'
        WHEN old_score <> new_score THEN 'updated'
        WHEN old_score IS NULL THEN 'inserted'
        ELSE 'expired'
    END AS change_kind
FROM judged_signups
GROUP BY user_id
