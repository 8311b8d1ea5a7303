-- Combined search of the file corpus for 'The que thing'.
WITH lines AS (
  SELECT DISTINCT path, line_offset, line, regexp_extract(path, '[^/]*$') AS doc
  FROM file_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
occurrences AS (
  SELECT doc, unnest(regexp_extract_all(regexp_replace(lower(line), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM lines
),
postings AS (SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc)
SELECT 'the que thing' AS query, doc, sum(tf)::BIGINT AS score
FROM postings WHERE term IN ('the', 'que', 'thing') GROUP BY doc
