-- Token and distinct-term counts per document.
SELECT doc_id AS doc,
       coalesce(len(t), 0)::BIGINT AS n_tokens,
       coalesce(len(list_distinct(t)), 0)::BIGINT AS n_terms
FROM (SELECT doc_id,
             regexp_extract_all(regexp_replace(lower(text), '[^a-z \r\n]', '', 'g'), '[a-z]+') AS t
      FROM documents)
