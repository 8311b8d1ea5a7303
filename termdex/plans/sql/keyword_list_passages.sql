-- For each saved list and text file, the shortest run of words that holds all the list's keywords.
WITH lines AS (
  SELECT DISTINCT path, line_offset, line, regexp_extract(path, '[^/]*$') AS doc
  FROM file_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
tokens AS (
  SELECT path, doc, line_offset, unnest(words) AS term, generate_subscripts(words, 1) AS k
  FROM (SELECT path, doc, line_offset,
               regexp_extract_all(regexp_replace(lower(line), '[^a-z \r\n]', '', 'g'), '[a-z]+') AS words FROM lines)
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_offset, k) AS word FROM tokens),
keywords AS (SELECT DISTINCT list_id, lower(keyword) AS term FROM keyword_lists WHERE keyword <> ''),
sizes AS (SELECT list_id, count(*) AS n FROM keywords GROUP BY list_id),
hits AS (SELECT list_id, path, doc, line_offset, word, term FROM numbered JOIN keywords USING (term)),
complete AS (
  SELECT list_id, path FROM hits JOIN sizes USING (list_id) GROUP BY list_id, path, n HAVING count(DISTINCT term) = n
),
starts AS (
  SELECT h.*, k.term AS other FROM hits h JOIN complete USING (list_id, path) JOIN keywords k USING (list_id)
),
reached AS (
  SELECT s.list_id, s.path, s.doc, s.line_offset, s.word, s.other, h.word AS next
  FROM starts s ASOF JOIN hits h
  ON s.list_id = h.list_id AND s.path = h.path AND s.other = h.term AND s.word <= h.word
),
passages AS (
  SELECT list_id, path, doc, line_offset, word AS first_word, max(next) AS last_word
  FROM reached JOIN sizes USING (list_id)
  GROUP BY list_id, path, doc, line_offset, word, n HAVING count(*) = n
)
SELECT list_id, path, doc, line_offset, first_word, last_word FROM passages
QUALIFY row_number() OVER (PARTITION BY list_id, path ORDER BY last_word - first_word, first_word) = 1
