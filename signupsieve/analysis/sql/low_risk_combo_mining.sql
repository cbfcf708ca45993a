-- Fraud rate of every occurring or listed 16-slot signature.
-- uses: scored_signups
SELECT
    signature,
    count(user_id) AS total_count,
    count(*) FILTER (is_softblocked_tf = 1) AS softblocked,
    100 * softblocked / nullif(total_count, 0) AS is_softblocked_rate,
    count(list_name) > 0 AS is_listed,
    total_count >= 20 AND 20 * softblocked <= total_count AS is_low_risk
FROM scored_signups
FULL JOIN (
    SELECT DISTINCT list_name, entry AS signature FROM rule_lists WHERE list_name = 'low_risk_combo'
) USING (signature)
GROUP BY signature
