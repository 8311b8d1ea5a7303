-- Postings of the text files, with the number of days on which lines holding the term were first listed.
WITH lines AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS doc, line_offset, any_value(line) AS line, min(listed_at)::DATE AS day
  FROM file_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
  GROUP BY path, line_offset
),
occurrences AS (
  SELECT doc, day, unnest(regexp_extract_all(regexp_replace(lower(line), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM lines
)
SELECT term, doc, count(*)::BIGINT AS tf, count(DISTINCT day)::INT AS batches FROM occurrences GROUP BY term, doc
