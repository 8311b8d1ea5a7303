-- Combined search for 'The que thing' over the live documents.
WITH valid AS (
  SELECT DISTINCT change_id, doc_id, version, op, changed_at, captured_at, lang, title, body
  FROM doc_changes WHERE (op = 'upsert' AND body IS NOT NULL) OR op = 'delete'
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC, changed_at DESC, change_id DESC) AS r
    FROM valid) WHERE r = 1
),
live AS (SELECT * FROM winners WHERE op = 'upsert'),
occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(body), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM live
),
postings AS (SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc)
SELECT 'the que thing' AS query, doc, sum(tf)::BIGINT AS score
FROM postings WHERE term IN ('the', 'que', 'thing') GROUP BY doc
