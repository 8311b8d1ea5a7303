-- Per build and term: documents whose counts equal those of the build's files, differ, or are on one side only.
WITH lines AS (
  SELECT DISTINCT path, line_offset, line, regexp_extract(path, '[^/]*$') AS doc,
    split_part(path, '/', 4) AS corpus
  FROM file_lines
  WHERE starts_with(path, '/data/corpus/') AND NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
pieces AS (
  SELECT corpus, doc, regexp_replace(lower(unnest(string_split(regexp_replace(line, '\r$', ''), chr(13)))), '[^a-z ]', '', 'g') AS piece
  FROM lines
),
tokens AS (
  SELECT corpus, doc, unnest(CASE WHEN piece = '' THEN [''] WHEN rtrim(piece) = '' THEN []::VARCHAR[]
                          ELSE string_split_regex(rtrim(piece), ' +') END) AS term
  FROM pieces
),
parsed AS (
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
builds AS (
  SELECT DISTINCT index_name, regexp_extract(index_name, '^idx-(.*)-v[0-9]+$', 1) AS corpus
  FROM index_lines WHERE regexp_matches(index_name, '^idx-.*-v[0-9]+$')
),
old AS (SELECT index_name, term, doc, sum(tf) AS tf FROM build_postings SEMI JOIN builds USING (index_name) GROUP BY ALL),
new AS (SELECT index_name, term, doc, count(*) AS tf FROM tokens JOIN builds USING (corpus) GROUP BY ALL)
SELECT index_name, term,
       count(*) FILTER (old.tf = new.tf) AS same, count(*) FILTER (old.tf <> new.tf) AS changed,
       count(*) FILTER (new.tf IS NULL) AS missing, count(*) FILTER (old.tf IS NULL) AS added
FROM old FULL JOIN new USING (index_name, term, doc)
GROUP BY index_name, term
