-- The texts of the documents.
SELECT text FROM documents
