-- Base names shared by several readable files.
WITH lines AS (
  SELECT DISTINCT path, line_offset, line, regexp_extract(path, '[^/]*$') AS doc
  FROM file_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
)
SELECT doc, count(DISTINCT path)::INTEGER AS n_paths,
       list(DISTINCT path ORDER BY path COLLATE "C") AS paths, count(*)::BIGINT AS lines
FROM lines GROUP BY doc HAVING count(DISTINCT path) >= 2
