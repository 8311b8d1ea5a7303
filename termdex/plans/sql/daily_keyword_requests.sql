-- Distinct valid requests per day of submission and keyword.
WITH requests AS (
  SELECT DISTINCT ON (request_id) request_id, submitted_at::DATE AS day, lower(trim(mode)) AS mode,
         list_filter(string_split(args, ' '), lambda x: x <> '') AS pieces
  FROM search_requests
),
keywords AS (
  SELECT DISTINCT request_id, day, lower(unnest(list_slice(pieces, 5, len(pieces)))) AS keyword
  FROM requests WHERE mode IN ('combined', 'per_term', 'doc_list')
)
SELECT day, keyword, count(*)::BIGINT AS requests FROM keywords GROUP BY day, keyword
