-- Index size after each capture day, applying the valid records captured so far.
WITH valid AS (
  SELECT DISTINCT change_id, doc_id, version, op, changed_at, captured_at, body,
         CAST(captured_at AS DATE) AS day,
         regexp_extract_all(regexp_replace(lower(coalesce(body, '')), '[^a-z \r\n]', '', 'g'), '[a-z]+') AS t
  FROM doc_changes WHERE (op = 'upsert' AND body IS NOT NULL) OR op = 'delete'
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(captured_at AS DATE)), max(CAST(captured_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS as_of
  FROM doc_changes
),
state AS (
  SELECT * FROM (
    SELECT d.as_of, v.*, row_number() OVER (PARTITION BY d.as_of, v.doc_id
                                            ORDER BY v.version DESC, v.changed_at DESC, v.change_id DESC) AS r
    FROM days d JOIN valid v ON v.day <= d.as_of) WHERE r = 1
)
SELECT d.as_of,
       count(s.doc_id)::BIGINT AS live_docs,
       coalesce(sum(len(list_distinct(s.t))), 0)::BIGINT AS postings,
       coalesce(sum(len(s.t)), 0)::BIGINT AS tokens
FROM days d LEFT JOIN state s ON s.as_of = d.as_of AND s.op = 'upsert'
GROUP BY d.as_of
