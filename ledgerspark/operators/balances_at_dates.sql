-- Balance of every account at each month end of its book's ledger.
WITH dates AS (
    SELECT book_id, CAST(last_day(unnest(generate_series(date_trunc('month', fy_start), CAST(ends AS TIMESTAMP), INTERVAL 1 MONTH))) AS DATE) AS date, ends
    FROM (SELECT b.book_id, b.fy_start, greatest(b.fy_end, coalesce(last_day(max(e.period)), b.fy_end)) AS ends
          FROM books b LEFT JOIN entries e USING (book_id) GROUP BY b.book_id, b.fy_start, b.fy_end)
),
lines AS (
    SELECT DISTINCT ON (book_id, entry_id) book_id, account, period + (day - 1) AS entry_date, debit - credit AS amount
    FROM entries WHERE line_type = 'E'
)
SELECT book_id, account, date, CAST(sum(amount) AS DECIMAL(19,2)) AS balance
FROM lines JOIN dates USING (book_id)
WHERE entry_date <= date AND date <= ends
GROUP BY ALL
