-- Fraud rate and share of the distinct registrations per value of four fields.
-- uses: labelled_signups
WITH fields AS (
    SELECT
        is_blocked, origin, signup_method, first_name,
        hour(timezone('UTC', event_timestamp))::VARCHAR AS registration_hour
    FROM (SELECT DISTINCT * FROM labelled_signups)
)
SELECT
    field_name,
    field_value,
    count(*) FILTER (NOT is_blocked) AS not_softblocked,
    count(*) FILTER (is_blocked) AS softblocked,
    100 * softblocked / count(*) AS is_softblocked_rate,
    count(*) AS total_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS percent_of_total
FROM (UNPIVOT fields ON COLUMNS(* EXCLUDE is_blocked) INTO NAME field_name VALUE field_value)
GROUP BY field_name, field_value
