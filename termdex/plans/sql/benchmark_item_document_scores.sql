-- Documents scored against each benchmark item's own tokens.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
),
items AS (
  SELECT item_id, term, count(*) AS weight FROM (
    SELECT item_id, unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
    FROM benchmark) GROUP BY item_id, term
)
SELECT i.item_id, p.doc, sum(i.weight * p.tf)::BIGINT AS score
FROM items i JOIN postings p USING (term) GROUP BY i.item_id, p.doc
