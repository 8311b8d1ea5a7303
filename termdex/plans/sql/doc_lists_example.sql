-- Ranked document lists for 'the Que thing', case-sensitive ('Que' finds nothing).
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT term, list(doc ORDER BY tf DESC, doc) AS docs
FROM postings WHERE term IN ('the', 'thing') GROUP BY term
