-- Next stored summary: computed rows for books with ledger lines, stored rows otherwise.
SELECT * FROM {{journal_summary}}
UNION ALL
SELECT DISTINCT book_id, journal, nullif(period, DATE '1899-12-30') AS period, folio, line_count, next_line,
       debit_customer, credit_customer, debit_supplier, credit_supplier,
       debit_class15, credit_class15, debit_class67, credit_class67
FROM journal_totals
WHERE book_id NOT IN (SELECT DISTINCT book_id FROM entries)
