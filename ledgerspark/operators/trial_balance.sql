-- Trial balance with subtotals by the first characters of the account number.
WITH lines AS (
    SELECT l.book_id, l.journal, l.debit, l.credit,
           CASE WHEN starts_with(l.account, CASE WHEN b.class0_role = 'C' THEN '9' ELSE '0' END) THEN coalesce(nullif(b.supplier_control, ''), '40100000')
                WHEN starts_with(l.account, CASE WHEN b.class0_role = 'C' THEN '0' ELSE '9' END) THEN coalesce(nullif(b.customer_control, ''), '41100000')
                ELSE l.account END AS general
    FROM (SELECT DISTINCT ON (book_id, entry_id) * FROM entries WHERE line_type = 'E') l JOIN books b USING (book_id)
    WHERE l.period + (l.day - 1) BETWEEN b.fy_start AND b.fy_end
),
levels AS (
    SELECT lines.*, level, CASE WHEN level = 4 THEN general ELSE left(general, level) END AS account
    FROM lines, (SELECT CAST(unnest(range(1, 5)) AS INTEGER) AS level)
),
totals AS (
    SELECT book_id, level, account,
           coalesce(sum(debit - credit) FILTER (WHERE journal = 'AN'), 0) AS opening,
           coalesce(sum(debit) FILTER (WHERE journal IS DISTINCT FROM 'AN'), 0) AS debit,
           coalesce(sum(credit) FILTER (WHERE journal IS DISTINCT FROM 'AN'), 0) AS credit
    FROM levels GROUP BY ALL
),
chart AS (SELECT DISTINCT ON (book_id, account) book_id, account, 4 AS level, account_label FROM accounts)
SELECT book_id, level, account, coalesce(account_label, '') AS label, CAST(opening AS DECIMAL(19,2)) AS opening, CAST(debit AS DECIMAL(19,2)) AS debit,
       CAST(credit AS DECIMAL(19,2)) AS credit, CAST(opening + debit - credit AS DECIMAL(19,2)) AS closing
FROM totals LEFT JOIN chart USING (book_id, account, level)
