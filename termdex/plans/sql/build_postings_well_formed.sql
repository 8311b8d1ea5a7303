-- Postings of every build's well-formed index lines, a pair listed twice summed.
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
)
SELECT index_name, term, doc, tf FROM build_postings
