-- Per account, the sum of its account balance rows (direct and rollup).
SELECT book_id, account,
       CAST(sum(debit) AS DECIMAL(19,2)) AS debit, CAST(sum(credit) AS DECIMAL(19,2)) AS credit,
       CAST(sum(debit_after_year) AS DECIMAL(19,2)) AS debit_after_year,
       CAST(sum(credit_after_year) AS DECIMAL(19,2)) AS credit_after_year,
       CAST(sum(entry_count) AS BIGINT) AS entry_count
FROM {{account_balances}}
GROUP BY book_id, account
