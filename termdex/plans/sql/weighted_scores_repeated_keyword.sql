-- Scores for the bag 'que thing thing': the repeated keyword counts twice.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT doc, sum(tf * CASE term WHEN 'thing' THEN 2 ELSE 1 END)::BIGINT AS score
FROM postings WHERE term IN ('que', 'thing') GROUP BY doc
