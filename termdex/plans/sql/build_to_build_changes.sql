-- Postings added, removed or changed by each build against the previous build of its corpus.
WITH parsed AS (
  SELECT index_name, built_at, line, split_part(line, chr(9), 1) AS term,
         substr(line, strpos(line, chr(9)) + 1) AS value
  FROM index_lines
),
good AS (
  SELECT index_name, built_at, term, string_split(substr(value, 2, length(value) - 2), ', ') AS entries
  FROM parsed
  WHERE strpos(line, chr(9)) > 0 AND starts_with(value, '{') AND ends_with(value, '}') AND length(value) >= 3
    AND list_bool_and(list_transform(string_split(substr(value, 2, length(value) - 2), ', '),
                                     lambda e: regexp_full_match(e, '(?s)(.*)=([0-9]+)')))
),
entries AS (SELECT index_name, built_at, term, unnest(entries) AS e FROM good),
build_postings AS (
  SELECT index_name, built_at, term,
         regexp_extract(e, '(?s)^(.*)=([0-9]+)$', 1) AS doc,
         sum(regexp_extract(e, '(?s)^(.*)=([0-9]+)$', 2)::BIGINT)::BIGINT AS tf
  FROM entries GROUP BY index_name, built_at, term, doc
),
tagged AS (
  SELECT regexp_extract(index_name, '^(.*)-v[0-9]+$', 1) AS corpus,
         TRY_CAST(regexp_extract(index_name, '-v([0-9]+)$', 1) AS BIGINT) AS k, term, doc, tf
  FROM build_postings
),
builds AS (
  SELECT DISTINCT regexp_extract(index_name, '^(.*)-v[0-9]+$', 1) AS corpus,
         TRY_CAST(regexp_extract(index_name, '-v([0-9]+)$', 1) AS BIGINT) AS k
  FROM index_lines
),
numbered AS (SELECT corpus, k, lag(k) OVER (PARTITION BY corpus ORDER BY k) AS previous FROM builds WHERE k IS NOT NULL),
pairs AS (SELECT * FROM numbered WHERE previous IS NOT NULL),
new AS (SELECT t.corpus, t.k, t.term, t.doc, t.tf FROM tagged t JOIN pairs USING (corpus, k)),
old AS (SELECT t.corpus, p.k, t.term, t.doc, t.tf FROM tagged t JOIN pairs p ON p.corpus = t.corpus AND p.previous = t.k)
SELECT corpus || '-v' || CAST(k AS VARCHAR) AS index_name, term, doc,
       CASE WHEN old.tf IS NULL THEN 'added' WHEN new.tf IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.tf AS old_tf, new.tf AS new_tf
FROM new FULL OUTER JOIN old USING (corpus, k, term, doc)
WHERE old.tf IS NULL OR new.tf IS NULL OR old.tf <> new.tf
