-- Per-term rankings for 'The que thing que': the que ranking appears twice.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
),
bag AS (SELECT * FROM (VALUES (1, 'the'), (2, 'que'), (3, 'thing'), (4, 'que')) AS b(occurrence, term))
SELECT p.term, p.doc, p.tf, p.rank
FROM (SELECT term, doc, tf, row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc)::INTEGER AS rank
      FROM postings WHERE term IN ('the', 'que', 'thing')) p
JOIN bag USING (term)
