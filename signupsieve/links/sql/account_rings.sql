-- Each user's ring, from the set of all users that it can reach.
-- uses: labelled_signups, linked_users
WITH RECURSIVE users AS (
    SELECT DISTINCT user_id, is_softblocked FROM labelled_signups
),
reachable (start, user_id) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT start, neighbour FROM reachable JOIN linked_users USING (user_id)
)
SELECT
    start AS user_id,
    min(user_id) AS ring_id,
    count(*) AS ring_size,
    count(*) FILTER (is_softblocked) AS softblocked_members
FROM reachable
JOIN users USING (user_id)
GROUP BY start
