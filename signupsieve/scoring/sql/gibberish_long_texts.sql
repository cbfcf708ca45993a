-- Gibberish measure of every document.
-- uses: document_texts as rated_texts, text_gibberish
SELECT doc_id, unique_pct, vowel_pct, word_pct, coalesce(gibberish, 0) AS gibberish
FROM documents
LEFT JOIN text_gibberish USING (text)
