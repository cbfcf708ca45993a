-- Devices from which a softblocked user registered.
-- uses: labelled_signups
SELECT DISTINCT device_id FROM labelled_signups WHERE is_softblocked AND device_id IS NOT NULL
