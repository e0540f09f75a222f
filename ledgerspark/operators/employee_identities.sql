-- Employees with a custom-field record and their external id.
SELECT e.book_id, e.employee_id, e.birth_name, e.married_name, e.first_name, f.external_id
FROM employees e JOIN employee_fields f ON f.book_id = e.book_id AND f.employee_id = e.employee_id
