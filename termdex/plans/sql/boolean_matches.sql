-- Saved lists as searches: keywords 1 and 2 required, keyword 3 excluded, the others optional.
WITH occurrences AS (
  SELECT doc_id AS doc, unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term FROM documents
),
postings AS (SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc),
keywords AS (SELECT list_id, position, lower(keyword) AS term FROM keyword_lists WHERE keyword <> ''),
scores AS (
  SELECT list_id, doc, sum(tf)::BIGINT AS score FROM keywords JOIN postings USING (term)
  WHERE position <> 3 GROUP BY list_id, doc
)
SELECT list_id, doc, score FROM scores s
WHERE NOT EXISTS (
    SELECT 1 FROM keywords k WHERE k.list_id = s.list_id AND position <= 2
    AND NOT EXISTS (SELECT 1 FROM postings p WHERE p.term = k.term AND p.doc = s.doc))
  AND NOT EXISTS (
    SELECT 1 FROM keywords k JOIN postings p USING (term) WHERE k.list_id = s.list_id AND position = 3 AND p.doc = s.doc)
