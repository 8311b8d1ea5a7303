-- Places where each combined request's keywords follow one another in a text file.
WITH lines AS (
  SELECT DISTINCT path, line_offset, line, regexp_extract(path, '[^/]*$') AS doc
  FROM file_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
files AS (
  SELECT path, doc, flatten(list(regexp_extract_all(regexp_replace(lower(line), '[^a-z \r\n]', '', 'g'), '[a-z]+') ORDER BY line_offset)) AS words
  FROM lines GROUP BY path, doc
),
requests AS (
  SELECT request_id, list_transform(list_slice(pieces, 5, len(pieces)), lambda k: lower(k)) AS phrase
  FROM (SELECT DISTINCT ON (request_id) request_id, mode, list_filter(string_split(args, ' '), lambda x: x <> '') AS pieces
        FROM search_requests)
  WHERE lower(trim(mode)) = 'combined' AND len(pieces) > 5
),
placed AS (SELECT path, doc, words, unnest(words) AS word, generate_subscripts(words, 1) AS k FROM files),
phrases AS (SELECT DISTINCT phrase FROM requests),
starts AS (
  SELECT phrase, doc FROM phrases JOIN placed ON word = phrase[1]
  WHERE words[k + 1] = phrase[2] AND list_slice(words, k, k + len(phrase) - 1) = phrase
),
counts AS (SELECT phrase, doc, count(*) AS matches FROM starts GROUP BY ALL)
SELECT request_id, doc, matches FROM requests JOIN counts USING (phrase)
