-- Gibberish measure of every registration's login address.
-- uses: address_texts as rated_texts, text_gibberish
SELECT header.user_id, username, unique_pct, vowel_pct, word_pct, coalesce(gibberish, 0) AS gibberish
FROM registrations
LEFT JOIN text_gibberish ON text = username
