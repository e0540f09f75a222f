-- Distinct document references with their stem before the first dot.
SELECT book_id, document_ref, split_part(document_ref, '.', 1) AS stem
FROM (SELECT DISTINCT book_id, document_ref FROM entries WHERE document_ref IS NOT NULL)
