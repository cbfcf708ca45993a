-- Features, fired rules, score and signature for the rows of a relation enriched_signups, which
-- the statement that uses this one supplies.
-- uses: rule_catalogue, score_bands
WITH lists AS (
    SELECT map(list(list_name), list(entries)) AS listed
    FROM (SELECT list_name, list(entry) AS entries FROM rule_lists GROUP BY ALL)
),
catalogue AS (
    SELECT list(name ORDER BY rule_number) AS names, list(weight ORDER BY rule_number) AS weights
    FROM rule_catalogue
),
featured AS (
    SELECT
        *,
        (FROM lists) AS listed,
        (SELECT names FROM catalogue) AS names,
        (SELECT weights FROM catalogue) AS weights,
        (contains(first_name, ' ') IS TRUE)::INT AS is_two_names,
        (sb_email_handle = email_handle IS TRUE)::INT AS prev_blocked_email_handle,
        (email_domain IS NOT NULL AND email_domain NOT IN (
            SELECT entry FROM rule_lists WHERE list_name = 'common_domain'
        ))::INT AS uncommon_domain,
        ((
            contains(email_handle, '+')
            OR NOT regexp_matches(email, '(?s)@.*\.')
            OR len(string_split(email, '@')) > 2
            OR regexp_matches(email, '\.\.|\.@|@\.')
            OR regexp_matches(email_domain, '\.c[mo]$')
        ) IS TRUE)::INT AS likely_invalid_email,
        (email_domain IN (
            SELECT entry FROM rule_lists WHERE list_name = 'disposable_domain'
        ) IS TRUE)::INT AS disposable_domain,
        if(
            firewall_bot_score BETWEEN 0 AND 95, greatest(ceil(firewall_bot_score / 5), 1) * 5, 100
        )::INT AS bot_score_bucket,
        (first_name IS NOT NULL)::INT AS first_name_spec_char
    FROM enriched_signups
),
tested AS (
    SELECT
        * EXCLUDE (listed),
        bot_score_bucket > 60
            AND registration_hour IN (0, 2, 4, 5, 6, 8, 11, 12, 14, 15, 17, 19, 20, 21) AS human,
        [
            prev_blocked_email_handle = 1,
            uncommon_domain = 1,
            disposable_domain = 1,
            bot_score_bucket > 90,
            is_emulator = 1,
            regexp_full_match(lower(origin), '(?s)web.*|ipod|ipad|unknown'),
            likely_invalid_email = 1,
            list_contains(listed['risky_zip'], zip),
            signup_method = 'email',
            registration_hour NOT BETWEEN 1 AND 16,
            list_contains(listed['risky_email_nums'], email_nums),
            count_email_nums > 5,
            list_contains(listed['low_risk_state'], state_name),
            emails_are_bouncing = 1,
            is_fraud_device_id = 1,
            is_fraud_ip_address = 1,
            human,
            list_contains(listed['hour_state'], state_name)
                AND registration_hour IN (4, 5, 6, 7, 9, 10, 11, 12, 13, 14, 16, 23),
            lower(origin) = 'iphone' AND is_fraud_ip_address = 0,
            list_contains(listed['risky_first_name'], first_name),
            human AND is_fraud_device_id = 1,
            count_accounts >= 15
        ] AS outcomes
    FROM featured
),
summed AS (
    SELECT
        * EXCLUDE (names, weights, human, outcomes),
        [slot FOR slot IN range(1, 23) IF outcomes[slot]] AS fired,
        [if(outcomes[slot], names[slot], '') FOR slot IN range(1, 23)] AS slots,
        list_sum([if(outcomes[slot], weights[slot], 0) FOR slot IN range(1, 23)])::INT AS score
    FROM tested
)
SELECT
    *,
    array_to_string(slots, ',') || ',' AS rules_triggered,
    array_to_string(slots[:16], ',') || ',' AS signature
FROM summed
LEFT JOIN score_bands USING (score)
