-- Quality of flagging everything at or above each occurring score.
-- uses: final_scores
SELECT
    cutoff,
    count(*) AS flagged,
    sum(is_softblocked_tf)::BIGINT AS caught,
    caught / flagged AS precision_rate,
    caught / (SELECT nullif(sum(is_softblocked_tf), 0) FROM final_scores) AS recall_rate,
    (flagged - caught) / (SELECT nullif(sum(1 - is_softblocked_tf), 0) FROM final_scores)
        AS false_alarm_rate,
    2 * caught / (flagged + (SELECT sum(is_softblocked_tf) FROM final_scores)) AS f1
FROM (SELECT DISTINCT risk_score AS cutoff FROM final_scores)
JOIN final_scores ON risk_score >= cutoff
GROUP BY cutoff
