-- Lines of readable files, each (path, line_offset) once.
WITH lines AS (
  SELECT DISTINCT path, line_offset, line, regexp_extract(path, '[^/]*$') AS doc
  FROM file_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
)
SELECT path, line_offset, line FROM lines
