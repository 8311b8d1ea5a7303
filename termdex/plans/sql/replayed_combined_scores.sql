-- Scores of every valid combined request in the build it names.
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
requests AS (
  SELECT request_id, mode, index_name, keywords, out_path,
         coalesce(mode IN ('combined', 'per_term', 'doc_list') AND len(keywords) > 0, false) AS valid
  FROM (
    SELECT request_id, lower(trim(mode)) AS mode, index_name,
           list_slice(pieces, 5, len(pieces)) AS keywords, pieces[2] AS out_path
    FROM (SELECT DISTINCT ON (request_id) request_id, mode, index_name,
                 list_filter(string_split(args, ' '), lambda x: x <> '') AS pieces
          FROM search_requests)
  )
),
bags AS (
  SELECT request_id, index_name, term, count(*) AS weight FROM (
    SELECT request_id, index_name, lower(unnest(keywords)) AS term FROM requests
    WHERE valid AND mode = 'combined') GROUP BY ALL
),
scores AS (
  SELECT b.request_id, p.doc, sum(p.tf * b.weight)::BIGINT AS score
  FROM bags b JOIN build_postings p ON p.index_name = b.index_name AND p.term = b.term
  GROUP BY b.request_id, p.doc
)
SELECT request_id, doc, score FROM scores
