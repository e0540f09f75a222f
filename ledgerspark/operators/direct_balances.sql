-- Per account: totals, totals of periods on or after the year end, line count.
WITH lines AS (
    SELECT DISTINCT book_id, entry_id, account, period, debit, credit
    FROM entries WHERE line_type = 'E'
)
SELECT l.book_id, l.account,
       CAST(sum(l.debit) AS DECIMAL(19,2)) AS debit,
       CAST(sum(l.credit) AS DECIMAL(19,2)) AS credit,
       CAST(coalesce(sum(l.debit) FILTER (WHERE l.period >= nullif(b.fy_end, DATE '1899-12-30')), 0) AS DECIMAL(19,2)) AS debit_after_year,
       CAST(coalesce(sum(l.credit) FILTER (WHERE l.period >= nullif(b.fy_end, DATE '1899-12-30')), 0) AS DECIMAL(19,2)) AS credit_after_year,
       CAST(count(*) AS BIGINT) AS entry_count
FROM lines l LEFT JOIN books b USING (book_id)
GROUP BY l.book_id, l.account
