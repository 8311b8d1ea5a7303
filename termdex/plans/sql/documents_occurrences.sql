-- One row per token occurrence of the documents table.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT term, doc FROM occurrences
