-- Distinct roster identities present on each payslip month of their book.
SELECT DISTINCT r.book_id, m.period AS month, r.employee_id, r.external_id, r.usual_name
FROM {{employee_roster}} r
JOIN (SELECT DISTINCT book_id, period FROM payslips) m ON m.book_id = r.book_id
WHERE (r.entry_date IS NULL OR r.entry_date <= m.period) AND (r.exit_date IS NULL OR r.exit_date >= m.period)
