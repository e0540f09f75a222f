-- Sorted stoppage start dates per employee since 2020-06-01, repeats kept.
SELECT book_id, employee_id, list(start_date ORDER BY start_date) AS start_dates
FROM {{work_stoppages}}
GROUP BY book_id, employee_id
