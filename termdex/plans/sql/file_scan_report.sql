-- Per path: base name, readability, distinct lines and repeated rows.
SELECT path, regexp_extract(path, '[^/]*$') AS doc,
       NOT (starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.')) AS readable,
       count(DISTINCT line_offset)::BIGINT AS lines,
       (count(*) - count(DISTINCT line_offset))::BIGINT AS repeated_rows
FROM file_lines GROUP BY path
