-- Lines of each book's fiscal year as tax auditors ask for them.
WITH lines AS (
    SELECT l.book_id, l.entry_id, l.journal, CAST(l.period + (l.day - 1) AS DATE) AS entry_date, l.account,
           coalesce(l.voucher, '') AS voucher, coalesce(l.label, '') AS label, l.debit, l.credit,
           CASE WHEN starts_with(l.account, CASE WHEN b.class0_role = 'C' THEN '9' ELSE '0' END)
                THEN coalesce(nullif(b.supplier_control, ''), '40100000')
                WHEN starts_with(l.account, CASE WHEN b.class0_role = 'C' THEN '0' ELSE '9' END)
                THEN coalesce(nullif(b.customer_control, ''), '41100000') END AS control
    FROM (SELECT DISTINCT ON (book_id, entry_id) * FROM entries WHERE line_type = 'E') l JOIN books b USING (book_id)
    WHERE l.period + (l.day - 1) BETWEEN b.fy_start AND b.fy_end
),
firsts AS (SELECT *, min(entry_id) OVER (PARTITION BY book_id, journal, entry_date, voucher) AS first_id FROM lines),
chart AS (SELECT DISTINCT ON (book_id, account) book_id, account, account_label FROM accounts)
SELECT f.book_id, f.entry_id, dense_rank() OVER (PARTITION BY f.book_id ORDER BY f.entry_date, f.first_id) AS entry_number,
       f.journal, f.entry_date, coalesce(f.control, f.account) AS general_account, coalesce(g.account_label, '') AS general_label,
       CASE WHEN f.control IS NULL THEN '' ELSE f.account END AS party_account,
       CASE WHEN f.control IS NULL THEN '' ELSE coalesce(p.account_label, '') END AS party_label,
       f.voucher, f.label, f.debit, f.credit
FROM firsts f
LEFT JOIN chart g ON g.book_id = f.book_id AND g.account = coalesce(f.control, f.account)
LEFT JOIN chart p ON p.book_id = f.book_id AND p.account = f.account
