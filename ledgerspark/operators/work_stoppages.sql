-- Stoppages since 2020-06-01 with spaces removed from employee ids.
SELECT book_id, replace(employee_id, ' ', '') AS employee_id, reason, start_date
FROM stoppages WHERE start_date >= DATE '2020-06-01'
