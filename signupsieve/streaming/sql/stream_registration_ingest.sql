-- The distinct usable registrations, flat, with their day.
-- uses: signups
SELECT DISTINCT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS registration_day FROM signups
