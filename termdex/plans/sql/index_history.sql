-- Every posting of the document store with the time for which it held.
WITH valid AS (
  SELECT DISTINCT change_id, doc_id, version, op, changed_at, body FROM doc_changes
  WHERE (op = 'upsert' AND body IS NOT NULL) OR op = 'delete'
),
moments AS (SELECT DISTINCT doc_id, changed_at AS moment FROM valid),
states AS (
  SELECT m.doc_id, moment, arg_max(v, {'a': version, 'b': changed_at, 'c': change_id}) AS v
  FROM moments m JOIN valid v ON v.doc_id = m.doc_id AND v.changed_at <= moment
  GROUP BY m.doc_id, moment
),
periods AS (
  SELECT doc_id AS doc, moment AS valid_from, lead(moment) OVER (PARTITION BY doc_id ORDER BY moment) AS valid_to, v.op AS op, v.body AS body
  FROM states
),
occurrences AS (
  SELECT doc, valid_from, valid_to,
         unnest(regexp_extract_all(regexp_replace(lower(body), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM periods WHERE op = 'upsert'
),
counts AS (SELECT term, doc, valid_from, valid_to, count(*)::BIGINT AS tf FROM occurrences GROUP BY ALL),
marked AS (
  SELECT *, coalesce(lag(valid_to) OVER w = valid_from AND lag(tf) OVER w = tf, false) AS same
  FROM counts WINDOW w AS (PARTITION BY term, doc ORDER BY valid_from)
),
stretches AS (
  SELECT *, sum((NOT same)::INT) OVER (PARTITION BY term, doc ORDER BY valid_from) AS stretch FROM marked
)
SELECT term, doc, min(valid_from) AS valid_from,
       CASE WHEN count(*) = count(valid_to) THEN max(valid_to) END AS valid_to, any_value(tf) AS tf
FROM stretches GROUP BY term, doc, stretch
