-- Roster: padded ids, usual name, effective entry and exit ("none" sorts first).
WITH z AS (
    SELECT e.book_id, e.employee_id, f.external_id, e.birth_name, e.married_name, e.first_name,
           coalesce(e.entry1, DATE '1899-12-30') AS e1, coalesce(e.exit1, DATE '1899-12-30') AS x1,
           coalesce(e.entry2, DATE '1899-12-30') AS e2, coalesce(e.exit2, DATE '1899-12-30') AS x2
    FROM employees e JOIN employee_fields f ON f.book_id = e.book_id AND f.employee_id = e.employee_id
)
SELECT book_id,
       lpad(replace(employee_id, ' ', ''), CAST(greatest(length(replace(employee_id, ' ', '')), 6) AS INTEGER), '0') AS employee_id,
       lpad(external_id, CAST(greatest(length(external_id), 6) AS INTEGER), '0') AS external_id,
       CASE WHEN married_name IS NOT NULL AND married_name <> '' THEN married_name ELSE birth_name END AS usual_name,
       first_name,
       nullif(CASE WHEN e2 > e1 OR (e2 >= x1 AND e2 <> DATE '1899-12-30') THEN e2 ELSE e1 END, DATE '1899-12-30') AS entry_date,
       nullif(CASE WHEN x1 >= e1 AND e2 = DATE '1899-12-30' THEN x1
                   WHEN x2 >= e2 AND x2 <> DATE '1899-12-30' THEN x2
                   ELSE DATE '1899-12-30' END, DATE '1899-12-30') AS exit_date
FROM z
