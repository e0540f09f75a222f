-- Roster rows employed on the first day of their book's current pay period.
SELECT r.book_id, m.month, r.employee_id, r.external_id, r.usual_name, r.first_name, r.entry_date, r.exit_date
FROM {{employee_roster}} r
JOIN (SELECT book_id, CAST(date_trunc('month', nullif(pay_period, DATE '1899-12-30')) AS DATE) AS month
      FROM books WHERE kind = 'PAIE' AND nullif(pay_period, DATE '1899-12-30') IS NOT NULL) m
  ON m.book_id = r.book_id
WHERE (r.entry_date IS NULL OR r.entry_date <= m.month) AND (r.exit_date IS NULL OR r.exit_date >= m.month)
