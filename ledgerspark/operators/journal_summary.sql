-- Journal summary of every book, stated directly over the exported tables.
WITH lines AS (
    SELECT DISTINCT ON (book_id, entry_id) *
    FROM entries
    WHERE line_type = 'E' AND journal IS NOT NULL
),
settings AS (
    SELECT book_id,
           CASE WHEN class0_role = 'C' THEN '9' ELSE '0' END AS supplier_prefix,
           CASE WHEN class0_role = 'C' THEN '0' ELSE '9' END AS customer_prefix
    FROM books
),
keyed AS (
    SELECT l.book_id, l.journal,
           CASE WHEN l.journal = 'AN' THEN NULL ELSE l.period END AS period,
           CASE WHEN l.journal = 'AN' THEN 0 ELSE l.folio END AS folio,
           l.folio_line, l.debit, l.credit, l.account,
           coalesce(s.customer_prefix, '9') AS cp,
           coalesce(s.supplier_prefix, '0') AS sp
    FROM lines l LEFT JOIN settings s USING (book_id)
)
SELECT book_id, journal, CAST(period AS DATE) AS period, CAST(folio AS INTEGER) AS folio,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(CASE WHEN coalesce(max(folio_line), 0) = 0 THEN 0
                 ELSE (floor(max(folio_line) / 10) + 1) * 10 END AS BIGINT) AS next_line,
       CAST(coalesce(sum(debit) FILTER (WHERE starts_with(account, cp)), 0) AS DECIMAL(19,2)) AS debit_customer,
       CAST(coalesce(sum(credit) FILTER (WHERE starts_with(account, cp)), 0) AS DECIMAL(19,2)) AS credit_customer,
       CAST(coalesce(sum(debit) FILTER (WHERE starts_with(account, sp)), 0) AS DECIMAL(19,2)) AS debit_supplier,
       CAST(coalesce(sum(credit) FILTER (WHERE starts_with(account, sp)), 0) AS DECIMAL(19,2)) AS credit_supplier,
       CAST(coalesce(sum(debit) FILTER (WHERE substr(account, 1, 1) IN ('1','2','3','4','5')), 0) AS DECIMAL(19,2)) AS debit_class15,
       CAST(coalesce(sum(credit) FILTER (WHERE substr(account, 1, 1) IN ('1','2','3','4','5')), 0) AS DECIMAL(19,2)) AS credit_class15,
       CAST(CASE WHEN journal = 'AN' THEN 0 ELSE coalesce(sum(debit) FILTER (WHERE substr(account, 1, 1) IN ('6','7')), 0) END AS DECIMAL(19,2)) AS debit_class67,
       CAST(CASE WHEN journal = 'AN' THEN 0 ELSE coalesce(sum(credit) FILTER (WHERE substr(account, 1, 1) IN ('6','7')), 0) END AS DECIMAL(19,2)) AS credit_class67
FROM keyed
GROUP BY book_id, journal, period, folio
