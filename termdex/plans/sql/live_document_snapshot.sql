-- The latest valid version of each live document.
WITH valid AS (
  SELECT DISTINCT change_id, doc_id, version, op, changed_at, captured_at, lang, title, body
  FROM doc_changes WHERE (op = 'upsert' AND body IS NOT NULL) OR op = 'delete'
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC, changed_at DESC, change_id DESC) AS r
    FROM valid) WHERE r = 1
),
live AS (SELECT * FROM winners WHERE op = 'upsert')
SELECT doc_id, version, changed_at, lang, title, body FROM live
