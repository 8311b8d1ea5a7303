-- Per lower-cased keyword: valid requests asking for it, and its occurrences.
WITH requests AS (
  SELECT request_id, mode, index_name, keywords, out_path,
         coalesce(mode IN ('combined', 'per_term', 'doc_list') AND len(keywords) > 0, false) AS valid
  FROM (
    SELECT request_id, lower(trim(mode)) AS mode, index_name,
           list_slice(pieces, 5, len(pieces)) AS keywords, pieces[2] AS out_path
    FROM (SELECT DISTINCT ON (request_id) request_id, mode, index_name,
                 list_filter(string_split(args, ' '), lambda x: x <> '') AS pieces
          FROM search_requests)
  )
),
asked AS (SELECT request_id, lower(unnest(keywords)) AS keyword FROM requests WHERE valid)
SELECT keyword, count(DISTINCT request_id)::BIGINT AS requests, count(*)::BIGINT AS occurrences
FROM asked GROUP BY keyword
