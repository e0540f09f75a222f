-- Postings refused when their month start is on or before the closed period.
SELECT p.seq, p.book_id, CAST(date_trunc('month', p.entry_date) AS DATE) AS period,
       NOT coalesce(CAST(date_trunc('month', p.entry_date) AS DATE) <= nullif(b.closed_through, DATE '1899-12-30'), false) AS accepted,
       CASE WHEN coalesce(CAST(date_trunc('month', p.entry_date) AS DATE) <= nullif(b.closed_through, DATE '1899-12-30'), false)
            THEN 'closed period' END AS reason
FROM postings p LEFT JOIN books b USING (book_id)
