-- The chart with the totals of accounts that record no line set to zero.
SELECT book_id, account, account_type, account_label, control_account,
       CAST(CASE WHEN entry_count = 0 THEN 0 ELSE debit END AS DECIMAL(19,2)) AS debit,
       CAST(CASE WHEN entry_count = 0 THEN 0 ELSE credit END AS DECIMAL(19,2)) AS credit,
       CAST(CASE WHEN entry_count = 0 THEN 0 ELSE debit_after_year END AS DECIMAL(19,2)) AS debit_after_year,
       CAST(CASE WHEN entry_count = 0 THEN 0 ELSE credit_after_year END AS DECIMAL(19,2)) AS credit_after_year,
       CAST(CASE WHEN entry_count = 0 THEN 0 ELSE entry_count END AS BIGINT) AS entry_count,
       next_letter
FROM accounts
