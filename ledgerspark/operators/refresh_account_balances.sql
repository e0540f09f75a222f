-- The chart with computed totals copied on; accounts without computed totals keep theirs.
SELECT a.book_id, a.account, a.account_type, a.account_label, a.control_account,
       CAST(CASE WHEN t.account IS NOT NULL THEN t.debit ELSE a.debit END AS DECIMAL(19,2)) AS debit,
       CAST(CASE WHEN t.account IS NOT NULL THEN t.credit ELSE a.credit END AS DECIMAL(19,2)) AS credit,
       CAST(CASE WHEN t.account IS NOT NULL THEN t.debit_after_year ELSE a.debit_after_year END AS DECIMAL(19,2)) AS debit_after_year,
       CAST(CASE WHEN t.account IS NOT NULL THEN t.credit_after_year ELSE a.credit_after_year END AS DECIMAL(19,2)) AS credit_after_year,
       CAST(CASE WHEN t.account IS NOT NULL THEN t.entry_count ELSE a.entry_count END AS BIGINT) AS entry_count,
       a.next_letter
FROM accounts a LEFT JOIN {{computed_totals}} t ON t.book_id = a.book_id AND t.account = a.account
