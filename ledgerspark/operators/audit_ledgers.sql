-- Entries and lines that break a bookkeeping rule.
WITH lines AS (
    SELECT DISTINCT book_id, entry_id, line_type, account, journal, period + CAST(day - 1 AS INTEGER) AS entry_date,
           coalesce(voucher, '') AS voucher, folio_line, debit, credit
    FROM entries
),
e AS (SELECT * FROM lines WHERE line_type = 'E')
SELECT book_id, min(entry_id) AS entry_id, 'unbalanced' AS fault, CAST(sum(debit - credit) AS DECIMAL(19, 2)) AS difference
FROM e GROUP BY book_id, journal, entry_date, voucher HAVING sum(debit - credit) <> 0
UNION ALL
SELECT book_id, entry_id, 'unknown_account', NULL FROM e
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.book_id = e.book_id AND a.account = e.account)
UNION ALL
SELECT book_id, entry_id, 'invalid_account', NULL FROM e WHERE left(account, 1) NOT IN ('0', '1', '2', '3', '4', '5', '6', '7', '9')
UNION ALL
SELECT book_id, entry_id, 'stray_companion', NULL FROM lines c
WHERE line_type IN ('A', 'T') AND NOT EXISTS (
    SELECT 1 FROM e WHERE e.book_id = c.book_id AND e.entry_id = c.entry_id - 1 AND e.account = c.account
        AND e.folio_line = c.folio_line AND e.debit = c.debit AND e.credit = c.credit
)
