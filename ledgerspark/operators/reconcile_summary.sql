-- Summary rows found on one side only, all columns compared with nulls equal.
WITH computed AS (SELECT * FROM {{journal_summary}}),
stored AS (
    SELECT DISTINCT book_id, journal, nullif(period, DATE '1899-12-30') AS period, folio, line_count, next_line,
           debit_customer, credit_customer, debit_supplier, credit_supplier,
           debit_class15, credit_class15, debit_class67, credit_class67
    FROM journal_totals
)
SELECT 'computed' AS side, * FROM (SELECT * FROM computed EXCEPT SELECT * FROM stored)
UNION ALL
SELECT 'stored' AS side, * FROM (SELECT * FROM stored EXCEPT SELECT * FROM computed)
