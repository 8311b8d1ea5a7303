-- Global position of every posting: term descending, tf descending, doc ascending.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT term, doc, tf,
       row_number() OVER (ORDER BY term COLLATE "C" DESC, tf DESC, doc)::BIGINT AS position
FROM postings
