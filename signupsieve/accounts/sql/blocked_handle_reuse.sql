-- Users who share a handle with another, blocked user.
-- uses: handle_owners
SELECT
    own.user_id,
    own.handle,
    count(*) AS other_blocked_users,
    min(other.user_id) AS first_blocked_user,
    own.is_blocked
FROM handle_owners AS own
JOIN handle_owners AS other
  ON other.handle = own.handle AND other.user_id <> own.user_id AND other.is_blocked
GROUP BY ALL
