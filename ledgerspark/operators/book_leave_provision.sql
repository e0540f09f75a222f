-- Each company's paid-leave provision at year end as two ledger lines.
WITH slips AS (
    SELECT DISTINCT *, open_prior_days_due - open_prior_days_taken AS prior_open FROM payslips
),
used AS (SELECT *, least(days_booked, prior_open) AS prior_used FROM slips),
valued AS (
    SELECT book_id, period,
           leave_base * 0.1 + open_provision - open_amount_taken
           - CASE WHEN open_days_taken + CASE WHEN prior_open = prior_used THEN days_booked - prior_used ELSE 0 END > 0 THEN day_rate ELSE 0 END
           + CASE WHEN open_prior_days_due > 0 THEN open_prior_provision - open_prior_amount_taken - day_rate ELSE 0 END AS total
    FROM used
),
latest AS (
    SELECT l.book_id, l.fy_end, p.book_id AS payroll, max(v.period) AS period
    FROM books l
    JOIN books p ON p.company_code = l.company_code AND p.kind = 'PAIE'
    JOIN payslips v ON v.book_id = p.book_id AND v.period <= l.fy_end
    WHERE l.kind = 'DC'
    GROUP BY l.book_id, l.fy_end, p.book_id
),
cents AS (
    SELECT t.book_id, t.fy_end, sum(v.total) * 100 AS amount, floor(sum(v.total) * 100) AS whole
    FROM latest t JOIN valued v ON v.book_id = t.payroll AND v.period = t.period
    GROUP BY t.book_id, t.fy_end
),
rounded AS (
    SELECT book_id, fy_end,
           CAST((whole + CASE WHEN amount - whole > 0.5 OR amount - whole = 0.5 AND whole % 2 <> 0 THEN 1 ELSE 0 END) / 100 AS DECIMAL(19, 2)) AS amount
    FROM cents
)
SELECT book_id, account, 'OD' AS journal, 0 AS folio, fy_end AS entry_date,
       CAST(greatest(sign * amount, 0) AS DECIMAL(19, 2)) AS debit, CAST(greatest(-sign * amount, 0) AS DECIMAL(19, 2)) AS credit
FROM rounded, (VALUES ('64120000', 1), ('42820000', -1)) AS sides(account, sign)
WHERE amount <> 0
