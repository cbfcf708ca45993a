-- Every registration with all that can be read from the row itself.
SELECT
    *,
    CAST(timezone('UTC', event_timestamp) AS DATE) AS registration_day,
    registration_day - dayofweek(registration_day)::INT AS registration_week,
    hour(timezone('UTC', event_timestamp))::INT AS registration_hour,
    string_split(user_agent, 'MarketApp/')[2] AS app_part,
    string_split(app_part, '; ') AS app_details,
    string_split(app_part, ' ')[1] AS app_version,
    string_split(string_split(user_agent, 'build: ')[2], ';')[1] AS app_build,
    app_details[2] AS device_type,
    replace(string_split(device_type, 'iPhone')[2], ',', '.') AS iphone_type,
    app_details[3] AS os,
    string_split(os, ' ')[1] AS os_type,
    string_split(os, ' ')[2] AS os_version,
    string_split(app_details[4], ')')[1] AS lang,
    string_split(user_agent, '(')[1] AS ua_part1,
    (regexp_matches(lower(user_agent), '(?s)blue.?stack|nox|memu|android.?studio') IS TRUE)::INT
        AS is_emulator,
    nullif(regexp_extract(username, '^[a-zA-Z0-9_.+-]+'), '') AS email_handle,
    length(email_handle)::INT AS length_email_handle,
    if(
        email_handle IS NULL,
        0,
        coalesce([top FOR top IN [10, 15, 20] IF length(email_handle) <= top][1], 21)
    ) AS length_email_handle_bin,
    nullif(regexp_extract(username, '@(.+)', 1), '') AS login_domain,
    nullif(regexp_extract(username, '\.[^.]*$'), '') AS top_level_domain,
    array_to_string(regexp_extract_all(email, '[0-9]+'), ',') AS email_nums,
    coalesce(length(email_nums), 0)::INT AS count_email_nums
FROM (SELECT header.*, * EXCLUDE (header) FROM registrations)
