-- Addresses from which a softblocked user registered.
-- uses: labelled_signups
SELECT DISTINCT ip_address FROM labelled_signups WHERE is_softblocked AND ip_address IS NOT NULL
