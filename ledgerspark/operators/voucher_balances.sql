-- Debit minus credit per (book, journal, voucher, account, period), with the label.
WITH lines AS (
    SELECT DISTINCT book_id, entry_id, journal, voucher, account, period, debit, credit
    FROM entries WHERE line_type = 'E'
),
labels AS (SELECT DISTINCT ON (book_id, account) book_id, account, account_label FROM accounts)
SELECT l.book_id, l.journal, l.voucher, l.account, l.period, lb.account_label,
       CAST(sum(l.debit - l.credit) AS DECIMAL(19,2)) AS balance
FROM lines l LEFT JOIN labels lb ON lb.book_id = l.book_id AND lb.account = l.account
GROUP BY l.book_id, l.journal, l.voucher, l.account, l.period, lb.account_label
