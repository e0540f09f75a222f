-- Ledger lines of a posting batch: each E line and its companion at the next id.
WITH p AS ({{prepared_postings}}),
ids AS ({{assign_entry_ids}}),
folios AS ({{assign_folio_lines}}),
n AS (
    SELECT p.*, ids.entry_id, folios.folio_line
    FROM p JOIN ids ON ids.seq = p.seq JOIN folios ON folios.seq = p.seq
)
SELECT book_id, seq, entry_id, 'E' AS line_type, 0 AS sub_line, account, journal, folio, folio_line,
       period, day, debit, credit, label, voucher, CAST(NULL AS DATE) AS due_date, due_date AS simple_due_date,
       CAST(NULL AS VARCHAR) AS centre, centre AS simple_centre, CAST(NULL AS DECIMAL(19,2)) AS split_amount
FROM n
UNION ALL
SELECT book_id, seq, entry_id + 1, 'A', 1, account, journal, folio, folio_line, period, day, debit, credit,
       NULL, NULL, NULL, NULL, centre, NULL, CAST(abs(debit - credit) AS DECIMAL(19,2))
FROM n WHERE centre <> ''
UNION ALL
SELECT book_id, seq, entry_id + 1, 'T', 1, account, journal, folio, folio_line, period, day, debit, credit,
       '', NULL, due_date, NULL, '', '', CAST(abs(debit - credit) AS DECIMAL(19,2))
FROM n WHERE centre = '' AND due_date IS NOT NULL
