-- One row per payroll book: company name and current pay period ("no date" read as null).
SELECT book_id, company_name, CAST(nullif(pay_period, DATE '1899-12-30') AS DATE) AS pay_period
FROM books
WHERE kind = 'PAIE'
