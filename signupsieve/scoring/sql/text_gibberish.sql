-- The gibberish measure of each non-empty text of a relation rated_texts, which the statement that
-- uses this one supplies.
WITH sized AS (
    SELECT
        text,
        length(text) AS size,
        if(size > 35 AND size % 35 BETWEEN 1 AND 9, size // 35, ceil(size / 35))::BIGINT AS chunks,
        string_split(text, '') AS characters
    FROM (SELECT DISTINCT text FROM rated_texts WHERE text <> '')
),
measured AS (
    SELECT
        text,
        100 * list_avg([
            list_unique(chunk) / len(chunk)
            FOR chunk IN [
                characters[35 * n - 34:if(n = chunks, size, 35 * n)] FOR n IN range(1, chunks + 1)
            ]
        ]) AS unique_pct,
        coalesce(
            100 * len(regexp_extract_all(text, '[aeiouAEIOU]'))
                / nullif(len(regexp_extract_all(text, '\pL')), 0),
            0
        ) AS vowel_pct,
        100 * len(regexp_extract_all(text, '[\pL\pN]+')) / size AS word_pct
    FROM sized
)
SELECT
    *,
    greatest(1, 100 / 6 * list_sum([
        log10(greatest(1, CASE
            WHEN m.p < m.lo THEN 100 * ln(m.lo - m.p) / ln(m.lo)
            WHEN m.p > m.hi THEN 100 * ln(m.p - m.hi) / ln(100 - m.hi)
        END))
        FOR m IN [
            {p: unique_pct, lo: 45, hi: 50},
            {p: vowel_pct, lo: 35, hi: 45},
            {p: word_pct, lo: 15, hi: 20}
        ]
    ])) AS gibberish
FROM measured
