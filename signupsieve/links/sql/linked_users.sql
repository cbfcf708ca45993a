-- Pairs of users who share a link that is no placeholder and has at most 100 users.
-- uses: link_uses
WITH members AS (
    SELECT * FROM (SELECT DISTINCT link_type, link_value, user_id FROM link_uses)
    WHERE link_value NOT IN ('', ' ', 'nan', 'NaN', '0.0.0.0', '0000000000000000')
    QUALIFY count(*) OVER (PARTITION BY link_type, link_value) <= 100
)
SELECT DISTINCT own.user_id, other.user_id AS neighbour
FROM members AS own
JOIN members AS other USING (link_type, link_value)
