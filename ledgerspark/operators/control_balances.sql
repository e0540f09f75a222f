-- Two control-account rollups per ledger book, fixed prefixes: suppliers '0', customers '9'.
WITH direct AS ({{direct_balances}}),
ledger_books AS (
    SELECT book_id FROM books WHERE kind = 'DC'
    UNION
    SELECT DISTINCT book_id FROM entries
),
sides AS (
    SELECT lb.book_id, coalesce(b.supplier_control, '40100000') AS account, '0' AS prefix, 1 AS side
    FROM ledger_books lb LEFT JOIN books b USING (book_id)
    UNION ALL
    SELECT lb.book_id, coalesce(b.customer_control, '41100000') AS account, '9' AS prefix, 2 AS side
    FROM ledger_books lb LEFT JOIN books b USING (book_id)
)
SELECT s.book_id, s.account,
       CAST(coalesce(sum(d.debit), 0) AS DECIMAL(19,2)) AS debit,
       CAST(coalesce(sum(d.credit), 0) AS DECIMAL(19,2)) AS credit,
       CAST(coalesce(sum(d.debit_after_year), 0) AS DECIMAL(19,2)) AS debit_after_year,
       CAST(coalesce(sum(d.credit_after_year), 0) AS DECIMAL(19,2)) AS credit_after_year,
       CAST(coalesce(sum(d.entry_count), 0) AS BIGINT) AS entry_count
FROM sides s LEFT JOIN direct d ON d.book_id = s.book_id AND substr(d.account, 1, 1) = s.prefix
GROUP BY s.book_id, s.account, s.side
