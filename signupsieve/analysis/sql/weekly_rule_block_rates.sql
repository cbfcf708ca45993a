-- Fraud rate among each rule's hits per week, against the week before.
-- uses: rule_outcomes
WITH weeks AS (
    SELECT
        registration_week,
        rule_number,
        count(*) FILTER (fires) AS fired,
        count(*) FILTER (fires AND blocked) AS fired_blocked,
        avg(blocked::INT) FILTER (fires) AS block_rate
    FROM rule_outcomes
    GROUP BY ALL
)
SELECT
    this.*,
    earlier.block_rate AS prev_block_rate,
    this.block_rate / nullif(earlier.block_rate, 0) - 1 AS rate_change
FROM weeks AS this
LEFT JOIN weeks AS earlier
  ON earlier.rule_number = this.rule_number
 AND earlier.registration_week = this.registration_week - 7
