-- Fraud rates per device type, step of the handle's gibberish and of the score, and rule flag.
-- uses: published_scores
WITH fields AS (
    SELECT
        is_softblocked_tf,
        device_type,
        (trunc(classify_handle_score / 5) * 5)::BIGINT::VARCHAR AS classify_handle_score,
        (trunc(risk_score / 100) * 100)::BIGINT::VARCHAR AS risk_score,
        COLUMNS('^rule_.*$|^.*_rule$')::VARCHAR AS '\0'
    FROM published_scores
),
rates AS (
    SELECT
        field_name,
        field_value,
        count(*) FILTER (is_softblocked_tf = 0) AS not_softblocked,
        count(*) FILTER (is_softblocked_tf = 1) AS softblocked,
        100 * softblocked / count(*) AS is_softblocked_rate,
        count(*) AS total_count,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS percent_of_total
    FROM (
        UNPIVOT fields ON COLUMNS(* EXCLUDE is_softblocked_tf) INTO NAME field_name VALUE field_value
    )
    WHERE field_name NOT LIKE '%pct_chg'
    GROUP BY field_name, field_value
)
SELECT * FROM rates
WHERE (field_name <> 'device_type' OR total_count >= 5)
  AND (field_name <> 'risk_score' OR is_softblocked_rate BETWEEN 10 AND 90)
