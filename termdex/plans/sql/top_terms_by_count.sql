-- The 100 most frequent terms with their positions.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT term, cf, position FROM (
  SELECT term, cf, row_number() OVER (ORDER BY cf DESC, term COLLATE "C")::INTEGER AS position
  FROM (SELECT term, sum(tf)::BIGINT AS cf FROM postings GROUP BY term)
) WHERE position <= 100
