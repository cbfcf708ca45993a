-- The counts behind the quality rules, and whether a document fails the two base rules.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
               unnest([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS five
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM repeated_windows, range(5) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
