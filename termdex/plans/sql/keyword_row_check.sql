-- Per saved keyword row: can it match a term, and in how many documents.
WITH occurrences AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
postings AS (
  SELECT term, doc, count(*)::BIGINT AS tf FROM occurrences GROUP BY term, doc
),
df AS (SELECT term, count(*) AS df FROM postings GROUP BY term)
SELECT k.list_id, k.position, k.keyword,
       coalesce(regexp_full_match(lower(k.keyword), '[a-z]+'), false) AS matchable,
       CASE WHEN coalesce(regexp_full_match(lower(k.keyword), '[a-z]+'), false)
            THEN coalesce(df.df, 0) ELSE 0 END::BIGINT AS df
FROM keyword_lists k LEFT JOIN df ON df.term = lower(k.keyword)
