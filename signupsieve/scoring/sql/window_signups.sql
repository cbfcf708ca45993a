-- The registrations of the 90-day window.
-- uses: pictured_registrations
SELECT * FROM pictured_registrations WHERE event_timestamp >= TIMESTAMPTZ '2023-11-02 00:00:00+00'
