-- Cost-centre companions of accepted postings with a centre.
SELECT seq, book_id, account, journal, folio, period, day, debit, credit,
       'A' AS line_type, 1 AS sub_line, centre,
       CAST(abs(debit - credit) AS DECIMAL(19,2)) AS split_amount,
       '*' AS nature, 'P' AS input_type, CAST(100 AS DECIMAL(15,4)) AS split_percent,
       CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS voucher
FROM ({{prepared_postings}})
WHERE centre <> ''
