-- Postings in ledger form.
SELECT seq, book_id, account, journal, folio,
       CAST(date_trunc('month', entry_date) AS DATE) AS period,
       CAST(day(entry_date) AS INTEGER) AS day,
       substr(coalesce(label, ''), 1, 30) AS label,
       substr(coalesce(voucher, ''), 1, 10) AS voucher,
       debit, credit,
       coalesce(centre, '') AS centre,
       nullif(due_date, DATE '1899-12-30') AS due_date,
       'BOT' AS operator
FROM postings
