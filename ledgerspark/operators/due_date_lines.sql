-- Due-date companions of accepted postings with a due date and no centre.
SELECT seq, book_id, account, journal, folio, period, day, debit, credit,
       'T' AS line_type, 1 AS sub_line, due_date, CAST(NULL AS DATE) AS simple_due_date,
       '' AS label, CAST(NULL AS VARCHAR) AS voucher, '' AS centre,
       CAST(abs(debit - credit) AS DECIMAL(19,2)) AS split_amount,
       CAST(NULL AS VARCHAR) AS nature, CAST(NULL AS VARCHAR) AS input_type,
       CAST(NULL AS DECIMAL(15,4)) AS split_percent, CAST(NULL AS VARCHAR) AS operator, 0 AS state
FROM ({{prepared_postings}})
WHERE centre = '' AND due_date IS NOT NULL
