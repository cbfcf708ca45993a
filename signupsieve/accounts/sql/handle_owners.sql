-- The distinct pairs of user and lower-cased login handle.
-- uses: labelled_signups
SELECT DISTINCT user_id, lower(regexp_extract(username, '^[a-zA-Z0-9_.+-]+')) AS handle, is_blocked
FROM labelled_signups
WHERE handle <> ''
