-- Text files with terms that match patterns made from the saved keywords.
WITH lines AS (
  SELECT DISTINCT path, line_offset, line, regexp_extract(path, '[^/]*$') AS doc
  FROM file_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
occurrences AS (SELECT doc, unnest(regexp_extract_all(regexp_replace(lower(line), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term FROM lines),
postings AS (SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc),
words AS (SELECT DISTINCT lower(keyword) AS w FROM keyword_lists WHERE regexp_full_match(lower(keyword), '[a-z]{4,}')),
patterns AS (SELECT w[1:2] || '?' || w[4] || '*' AS pattern FROM words UNION SELECT '*' || right(w, 3) FROM words),
matching AS (
  SELECT pattern, term FROM patterns
  JOIN (SELECT DISTINCT term FROM postings) ON regexp_full_match(term, replace(replace(pattern, '?', '.'), '*', '.*'))
)
SELECT pattern, doc, count(*)::BIGINT AS terms, sum(tf)::BIGINT AS score
FROM matching JOIN postings USING (term) GROUP BY pattern, doc
