-- Every saved keyword list scored as a combined search.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
)
SELECT k.list_id, p.doc, sum(p.tf)::BIGINT AS score
FROM keyword_lists k JOIN postings p ON p.term = lower(k.keyword)
GROUP BY k.list_id, p.doc
