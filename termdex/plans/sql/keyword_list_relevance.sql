-- BM25 relevance of documents for every saved keyword list.
WITH tokens AS (
  SELECT doc_id AS doc, unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS term
  FROM documents
),
counts AS (SELECT term, doc, count(*) AS tf FROM tokens GROUP BY ALL),
lengths AS (SELECT doc, count(*) AS length FROM tokens GROUP BY doc),
corpus AS (SELECT count(*) AS n, avg(length) AS mean FROM lengths),
frequencies AS (SELECT term, count(*) AS df FROM counts GROUP BY term)
SELECT list_id, doc,
       round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean))), 10) AS score
FROM keyword_lists k JOIN counts c ON lower(k.keyword) = c.term JOIN frequencies USING (term) JOIN lengths USING (doc), corpus
GROUP BY list_id, doc
