-- Trial balance by account class and book, with the chart size of each class.
SELECT l.book_id, b.company_name, l.account_class, l.line_count, l.debit, l.credit,
       coalesce(c.chart_accounts, 0) AS chart_accounts
FROM (
    SELECT book_id, substr(account, 1, 1) AS account_class, count(*) AS line_count,
           sum(debit) AS debit, sum(credit) AS credit
    FROM (SELECT DISTINCT book_id, entry_id, account, debit, credit FROM entries WHERE line_type = 'E')
    GROUP BY book_id, substr(account, 1, 1)
) l
JOIN books b ON b.book_id = l.book_id
LEFT JOIN (
    SELECT book_id, substr(account, 1, 1) AS account_class, count(DISTINCT account) AS chart_accounts
    FROM accounts
    GROUP BY book_id, substr(account, 1, 1)
) c ON c.book_id = l.book_id AND c.account_class = l.account_class
