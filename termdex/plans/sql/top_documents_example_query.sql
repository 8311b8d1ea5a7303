-- The 100 best documents for 'The que thing', with their positions.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT doc, score, position FROM (
  SELECT doc, score, row_number() OVER (ORDER BY score DESC, doc)::INTEGER AS position
  FROM (SELECT doc, sum(tf)::BIGINT AS score FROM postings
        WHERE term IN ('the', 'que', 'thing') GROUP BY doc)
) WHERE position <= 100
