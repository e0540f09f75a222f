-- Listing: raw id, full name, later entry, exit2 when not null (even "no date") else exit1.
SELECT e.book_id, e.employee_id,
       coalesce(CASE WHEN e.married_name IS NOT NULL AND e.married_name <> '' THEN e.married_name ELSE e.birth_name END, '')
         || ' ' || coalesce(e.first_name, '') AS full_name,
       nullif(greatest(coalesce(e.entry1, DATE '1899-12-30'), coalesce(e.entry2, DATE '1899-12-30')), DATE '1899-12-30') AS entry_date,
       nullif(CASE WHEN e.exit2 IS NOT NULL THEN e.exit2 ELSE coalesce(e.exit1, DATE '1899-12-30') END, DATE '1899-12-30') AS exit_date
FROM employees e JOIN employee_fields f ON f.book_id = e.book_id AND f.employee_id = e.employee_id
