-- Customer and supplier items entered twice, each with the earliest it repeats.
WITH items AS (
    SELECT book_id, 'ledger' AS source, 0 AS rank, entry_id AS id, account, debit, credit, CAST(period + (day - 1) AS DATE) AS date, voucher
    FROM (SELECT DISTINCT ON (book_id, entry_id) * FROM entries WHERE line_type = 'E')
    UNION ALL
    SELECT book_id, 'batch', 1, seq, account, debit, credit, entry_date, voucher FROM postings
),
parties AS (
    SELECT i.* REPLACE (lower(trim(left(coalesce(voucher, ''), 10), ' ')) AS voucher)
    FROM items i JOIN books b USING (book_id) WHERE left(account, 1) IN ('0', '9')
)
SELECT a.book_id, a.source, a.id, arg_min(b.source, (b.rank, b.id)) AS first_source, arg_min(b.id, (b.rank, b.id)) AS first_id
FROM parties a JOIN parties b ON a.book_id = b.book_id AND a.account = b.account AND a.debit = b.debit AND a.credit = b.credit
    AND abs(a.date - b.date) <= 7 AND (b.rank, b.id) < (a.rank, a.id) AND levenshtein(a.voucher, b.voucher) <= 1
GROUP BY a.book_id, a.source, a.id
