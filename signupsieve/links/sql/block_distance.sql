-- Breadth-first search from all softblocked users.
-- uses: labelled_signups, linked_users
WITH RECURSIVE reached (user_id, hops, nearest_user) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM labelled_signups WHERE is_softblocked
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_user)
    FROM reached
    JOIN linked_users USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
