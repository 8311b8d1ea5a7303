-- Term counts of the original line indexer, empty term included.
WITH lines AS (
  SELECT DISTINCT path, line_offset, line, regexp_extract(path, '[^/]*$') AS doc
  FROM file_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
pieces AS (
  SELECT doc, regexp_replace(lower(unnest(string_split(regexp_replace(line, '\r$', ''), chr(13)))), '[^a-z ]', '', 'g') AS piece
  FROM lines
),
tokens AS (
  SELECT doc, unnest(CASE WHEN piece = '' THEN [''] WHEN rtrim(piece) = '' THEN []::VARCHAR[]
                          ELSE string_split_regex(rtrim(piece), ' +') END) AS term
  FROM pieces
)
SELECT term, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY term, doc
