-- Export id -> internal id per book; the highest seq wins a shared export id.
WITH rows AS (
    SELECT e.book_id, e.seq, replace(e.employee_id, ' ', '') AS internal_id,
           CASE WHEN f.external_id IS NOT NULL AND f.external_id <> '' THEN f.external_id
                ELSE replace(e.employee_id, ' ', '') END AS raw_export
    FROM employees e LEFT JOIN employee_fields f ON f.book_id = e.book_id AND f.employee_id = e.employee_id
)
SELECT book_id, lpad(raw_export, CAST(greatest(length(raw_export), 6) AS INTEGER), '0') AS export_id, arg_max(internal_id, seq) AS internal_id
FROM rows
GROUP BY book_id, lpad(raw_export, CAST(greatest(length(raw_export), 6) AS INTEGER), '0')
