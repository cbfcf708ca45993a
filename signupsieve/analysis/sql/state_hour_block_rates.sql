-- Fraud rate per state and hour against that of all base rows.
-- uses: registration_base
SELECT
    state_name,
    registration_hour,
    count(*) AS total_count,
    sum(is_softblocked_tf)::BIGINT AS softblocked,
    100 * softblocked / total_count AS is_softblocked_rate,
    softblocked / total_count / (SELECT nullif(avg(is_softblocked_tf), 0) FROM registration_base)
        AS lift
FROM registration_base
WHERE state_name IS NOT NULL
GROUP BY state_name, registration_hour
