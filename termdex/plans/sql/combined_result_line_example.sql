-- The combined result line for 'The que thing'.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT 'the que thing' AS query,
       'the que thing' || chr(9) || '{' || string_agg(doc::VARCHAR || '=' || score::VARCHAR, ', ' ORDER BY score DESC, doc) || '}' AS line
FROM (SELECT doc, sum(tf)::BIGINT AS score FROM postings WHERE term IN ('the', 'que', 'thing') GROUP BY doc)
