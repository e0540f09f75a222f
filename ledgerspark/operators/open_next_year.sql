-- Opening lines of the next year: balances carried forward, classes 6 and 7 as the result.
WITH lines AS (
    SELECT l.book_id, coalesce(substr(l.account, 1, 1), '') AS class, l.account, b.fy_end, l.debit - l.credit AS amount
    FROM (SELECT DISTINCT ON (book_id, entry_id) * FROM entries WHERE line_type = 'E') l JOIN books b USING (book_id)
    WHERE l.period + (l.day - 1) BETWEEN b.fy_start AND b.fy_end
),
results AS (SELECT book_id, fy_end, sum(amount) AS amount FROM lines WHERE class IN ('6', '7') GROUP BY ALL),
moved AS (
    SELECT book_id, fy_end, account, amount FROM lines WHERE class NOT IN ('6', '7', '8')
    UNION ALL
    SELECT book_id, fy_end, CASE WHEN amount > 0 THEN '12900000' ELSE '12000000' END, amount FROM results
)
SELECT book_id, account, 'AN' AS journal, 0 AS folio, CAST(fy_end + 1 AS DATE) AS entry_date,
       CAST(greatest(sum(amount), 0) AS DECIMAL(19,2)) AS debit, CAST(greatest(-sum(amount), 0) AS DECIMAL(19,2)) AS credit
FROM moved GROUP BY book_id, fy_end, account HAVING sum(amount) <> 0
