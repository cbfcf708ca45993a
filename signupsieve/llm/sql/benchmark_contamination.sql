-- Each document's overlaps with benchmark items: alignments on which 11 of 13 consecutive words
-- agree, or all words of an item of 1 to 10.
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM benchmark
), item_words AS (
    SELECT item_id, least(len(words), 11) AS needed, unnest(words) AS word,
           unnest(range(len(words))) AS item_place
    FROM items
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents)
), agreements AS (
    SELECT doc_id, item_id, place - item_place AS shift, place,
           needed <= count(*) OVER (
               PARTITION BY doc_id, item_id, place - item_place ORDER BY place
               RANGE BETWEEN CURRENT ROW AND 12 FOLLOWING) AS starts_window
    FROM doc_words JOIN item_words USING (word)
), alignments AS (
    SELECT doc_id, item_id, count(*) AS matched
    FROM (
        SELECT * FROM agreements
        QUALIFY bool_or(starts_window) OVER (
            PARTITION BY doc_id, item_id, shift ORDER BY place
            RANGE BETWEEN 12 PRECEDING AND CURRENT ROW)
    )
    GROUP BY doc_id, item_id, shift
)
SELECT doc_id, count(matched) > 0 AS contaminated, count(matched) AS n_overlaps,
       first(item_id ORDER BY matched DESC, item_id) AS item_id,
       coalesce(max(matched), 0) AS matched_words
FROM documents LEFT JOIN alignments USING (doc_id)
GROUP BY doc_id
