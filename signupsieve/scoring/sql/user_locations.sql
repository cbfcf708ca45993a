-- Distinct postal codes and states per user.
SELECT DISTINCT try_cast(trim(user_id) AS BIGINT) AS user_id, zip, state_name
FROM user_zip
LEFT JOIN zip_state ON zip = geoid10
WHERE regexp_full_match(user_id, ' *[+-]?[0-9]+ *')
  AND try_cast(trim(user_id) AS BIGINT) IS NOT NULL
