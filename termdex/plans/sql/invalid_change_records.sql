-- Change records that cannot be applied, with the reason.
SELECT DISTINCT change_id, doc_id, version,
       CASE WHEN op = 'upsert' THEN 'null_body' ELSE 'bad_op' END AS reason
FROM doc_changes
WHERE NOT coalesce((op = 'upsert' AND body IS NOT NULL) OR op = 'delete', false)
