-- One row per term with its posting list, tf descending, then doc.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT term, list({'doc': doc, 'tf': tf} ORDER BY tf DESC, doc) AS postings
FROM postings GROUP BY term
