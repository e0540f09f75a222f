-- Unrounded debit and credit of every chart account over its E lines.
WITH sums AS (
    SELECT book_id, account, sum(debit) AS debit, sum(credit) AS credit
    FROM (SELECT DISTINCT book_id, entry_id, account, debit, credit FROM entries WHERE line_type = 'E')
    GROUP BY book_id, account
)
SELECT a.book_id, a.account, CAST(s.debit AS DECIMAL(19,2)) AS debit, CAST(s.credit AS DECIMAL(19,2)) AS credit
FROM accounts a LEFT JOIN sums s ON s.book_id = a.book_id AND s.account = a.account
