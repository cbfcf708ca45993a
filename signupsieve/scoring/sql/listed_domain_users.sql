-- Users and those of their mail domains that are listed.
-- uses: parsed_registrations
SELECT DISTINCT user_id, login_domain AS email_domain
FROM parsed_registrations
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND login_domain IN (SELECT domain FROM domain_list)
