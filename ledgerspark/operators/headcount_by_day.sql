-- Employees of each payroll book on every day of its year.
SELECT b.book_id, b.day, count(DISTINCT r.employee_id) AS headcount
FROM (SELECT book_id, CAST(unnest(generate_series(CAST(fy_start AS TIMESTAMP), CAST(fy_end AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM books WHERE kind = 'PAIE') b
LEFT JOIN {{employee_roster}} r ON r.book_id = b.book_id AND coalesce(r.entry_date <= b.day, true) AND coalesce(r.exit_date >= b.day, true)
GROUP BY ALL
