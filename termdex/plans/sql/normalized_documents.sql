-- Documents cleaned to lower-case a-z, space, CR and LF.
SELECT doc_id, regexp_replace(lower(text), '[^a-z \r\n]', '', 'g') AS text FROM documents
