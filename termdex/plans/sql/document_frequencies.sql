-- Number of documents holding each term, as a double.
WITH occurrences AS (
  SELECT DISTINCT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
)
SELECT term, count(*)::DOUBLE AS df_estimate FROM occurrences GROUP BY term
