-- Doc-list result line for 'thing'.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT term, term || chr(9) || ' -> ' || string_agg(doc::VARCHAR || ',  ', '' ORDER BY tf DESC, doc) AS line
FROM postings WHERE term = 'thing' GROUP BY term
