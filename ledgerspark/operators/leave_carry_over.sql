-- Payslips whose opening leave balance isn't the closing one of the payslip before.
WITH slips AS (
    SELECT book_id, employee_id, period, open_days_due - open_days_taken + open_prior_days_due - open_prior_days_taken AS opening, days_accrued - days_booked AS change
    FROM (SELECT DISTINCT * FROM payslips)
    WHERE (book_id, employee_id) NOT IN (
        SELECT (book_id, employee_id) FROM (SELECT DISTINCT * FROM payslips) GROUP BY book_id, employee_id, period HAVING count(*) > 1)
),
told AS (
    SELECT *, lag(opening + change) OVER w AS expected,
           first_value(opening) OVER w + sum(change) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried
    FROM slips WINDOW w AS (PARTITION BY book_id, employee_id ORDER BY period)
)
SELECT book_id, employee_id, period, CAST(opening AS DECIMAL(19,4)) AS opening, CAST(expected AS DECIMAL(19,4)) AS expected, CAST(carried AS DECIMAL(19,4)) AS carried
FROM told WHERE opening <> expected
