-- Every page's payload by length and digest, and the page whose record holds it.
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest),
                     page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to, url
FROM originals
