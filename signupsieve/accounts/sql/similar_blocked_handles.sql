-- Handles of six or more characters that are one edit away from a blocked one.
-- uses: handle_owners
SELECT own.handle, count(*) AS near_handles, min(other.handle) AS first_near_handle
FROM (SELECT DISTINCT handle FROM handle_owners WHERE length(handle) >= 6) AS own
JOIN (SELECT DISTINCT handle FROM handle_owners WHERE length(handle) >= 6 AND is_blocked) AS other
  ON length(other.handle) BETWEEN length(own.handle) - 1 AND length(own.handle) + 1
WHERE levenshtein(own.handle, other.handle) = 1
GROUP BY own.handle
