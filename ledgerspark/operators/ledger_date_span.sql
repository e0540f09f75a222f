-- Fiscal year of each ledger book, stretched to the month end of a later period.
SELECT b.book_id, b.fy_start AS first_date,
       CASE WHEN max(e.period) > b.fy_end THEN CAST(last_day(max(e.period)) AS DATE) ELSE b.fy_end END AS last_date
FROM books b LEFT JOIN entries e USING (book_id)
WHERE b.kind = 'DC'
GROUP BY b.book_id, b.fy_start, b.fy_end
