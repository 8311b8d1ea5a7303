-- Each distinct upsert with a body scored against every saved keyword list it hits.
WITH changes AS (
  SELECT DISTINCT change_id, doc_id, version, body FROM doc_changes
  WHERE op = 'upsert' AND body IS NOT NULL
),
terms AS (
  SELECT change_id, doc_id, version, term, count(*) AS tf FROM (
    SELECT change_id, doc_id, version,
           unnest(regexp_extract_all(regexp_replace(lower(body), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
    FROM changes) GROUP BY ALL
),
bags AS (
  SELECT list_id, lower(keyword) AS term, count(*) AS weight FROM keyword_lists
  WHERE keyword IS NOT NULL GROUP BY ALL
)
SELECT t.change_id, t.doc_id, t.version, b.list_id, sum(t.tf * b.weight)::BIGINT AS score
FROM terms t JOIN bags b USING (term)
GROUP BY t.change_id, t.doc_id, t.version, b.list_id
