-- Every text of a registration that is rated for gibberish.
-- uses: parsed_registrations
SELECT unnest([username, email_handle, login_domain, 'None']) AS text FROM parsed_registrations
