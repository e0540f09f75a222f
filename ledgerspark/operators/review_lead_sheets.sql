-- Accounts of books with audit cycles: cycle, closing balance and filed documents.
WITH lines AS (
    SELECT DISTINCT e.book_id, e.entry_id, e.account, e.debit - e.credit AS amount
    FROM entries e JOIN books b ON b.book_id = e.book_id
    WHERE e.line_type = 'E' AND e.period + CAST(e.day - 1 AS INTEGER) BETWEEN b.fy_start AND b.fy_end
),
sheet AS (
    SELECT book_id, account, sum(amount) AS balance
    FROM (SELECT book_id, account, amount FROM lines UNION ALL SELECT book_id, account, 0 FROM accounts)
    WHERE book_id IN (SELECT book_id FROM cycles)
    GROUP BY book_id, account
),
lookup_keys AS (SELECT row_number() OVER () AS rid, book_id, account FROM sheet),
filed AS (
    SELECT book_id, account, count(DISTINCT file_name) AS documents FROM review_notes WHERE note_type = 3 GROUP BY book_id, account
)
SELECT s.book_id, s.account, c.cycle, c.cycle_label, CAST(s.balance AS DECIMAL(19, 2)) AS balance,
       coalesce(f.documents, 0) AS documents, s.balance <> 0 AND coalesce(f.documents, 0) = 0 AS unsupported
FROM sheet s
LEFT JOIN {{cycle_lookup}} c ON c.book_id = s.book_id AND c.account = s.account
LEFT JOIN filed f ON f.book_id = s.book_id AND f.account = s.account
