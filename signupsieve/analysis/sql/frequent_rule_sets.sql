-- Sets of rules that at least one percent of the rows fire, by listing every row's subsets.
-- uses: scored_signups
WITH subsets AS (
    SELECT
        is_softblocked_tf,
        [rule FOR rule, place IN fired IF (choice >> (place - 1)) & 1 = 1] AS rules
    FROM (
        SELECT is_softblocked_tf, fired, unnest(range(1, 1 << len(fired))) AS choice
        FROM scored_signups
    )
)
SELECT
    array_to_string(rules, ',') AS rule_set,
    len(rules)::INT AS set_size,
    count(*) AS support,
    sum(is_softblocked_tf)::BIGINT AS blocked_rows,
    blocked_rows / support AS block_rate
FROM subsets
GROUP BY rules
HAVING 100 * support >= (SELECT count(*) FROM scored_signups)
