-- Chart accounts whose stored totals differ from the computed ones.
SELECT t.book_id, t.account, t.debit, t.credit, t.debit_after_year, t.credit_after_year, t.entry_count,
       a.debit AS stored_debit, a.credit AS stored_credit, a.debit_after_year AS stored_debit_after_year,
       a.credit_after_year AS stored_credit_after_year, a.entry_count AS stored_entry_count
FROM {{computed_totals}} t
JOIN (SELECT DISTINCT book_id, account, debit, credit, debit_after_year, credit_after_year, entry_count FROM accounts) a
  ON a.book_id = t.book_id AND a.account = t.account
WHERE t.debit IS DISTINCT FROM a.debit OR t.credit IS DISTINCT FROM a.credit
   OR t.debit_after_year IS DISTINCT FROM a.debit_after_year
   OR t.credit_after_year IS DISTINCT FROM a.credit_after_year
   OR t.entry_count IS DISTINCT FROM a.entry_count
