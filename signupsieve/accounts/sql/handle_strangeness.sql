-- Mean surprise of each handle's characters under the documents' trigram counts.
-- uses: parsed_registrations
WITH corpus AS (
    SELECT string_split('  ' || text || chr(10), '') AS c FROM documents WHERE text IS NOT NULL
),
positions AS (
    SELECT unnest(c) AS one, unnest(c[2:]) AS two, unnest(c[3:]) AS three FROM corpus
),
counts AS (
    SELECT gram, count(*) AS n
    FROM (SELECT unnest(['', one, one || two, one || two || three]) AS gram FROM positions)
    GROUP BY gram
),
triples AS (
    SELECT email_handle, place, substring('  ' || email_handle || chr(10), place, 3) AS abc
    FROM (
        SELECT email_handle, unnest(range(1, length(email_handle) + 2)) AS place
        FROM (SELECT DISTINCT email_handle FROM parsed_registrations)
    )
),
terms AS (
    SELECT
        email_handle,
        place,
        unnest([abc[3], abc[2:3], abc, '', abc[2], abc[1:2]]) AS gram,
        unnest([1e-3, 1e-2, 989e-3, 0, 0, 0]) AS above,
        unnest([0, 0, 0, 1e-3, 1e-2, 989e-3]) AS below
    FROM triples
),
probabilities AS (
    SELECT email_handle, sum(above * n) / sum(below * n) AS p
    FROM terms
    LEFT JOIN counts USING (gram)
    GROUP BY email_handle, place
)
SELECT
    email_handle,
    if(min(p) = 0, 'Infinity'::DOUBLE, avg(-ln(nullif(p, 0)))) AS strangeness,
    if(isinf(strangeness), strangeness, round_even(strangeness, 1)) AS strangeness_handle_score
FROM probabilities
GROUP BY email_handle
