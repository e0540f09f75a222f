-- Open customer and supplier balances by age: each charge less what the
-- account's payments, taken oldest due date first, still cover of it.
WITH lines AS (
    SELECT l.book_id, l.account, b.fy_end, l.entry_id,
           CASE WHEN starts_with(l.account, b.cp) THEN 'C' ELSE 'F' END AS account_type,
           CASE WHEN starts_with(l.account, b.cp) THEN l.debit - l.credit ELSE l.credit - l.debit END AS amount,
           coalesce(nullif(l.simple_due_date, DATE '1899-12-30'), l.period + (l.day - 1)) AS due
    FROM (SELECT DISTINCT ON (book_id, entry_id) * FROM entries WHERE line_type = 'E') l
    JOIN (SELECT book_id, nullif(fy_end, DATE '1899-12-30') AS fy_end,
                 CASE WHEN class0_role = 'C' THEN '0' ELSE '9' END AS cp,
                 CASE WHEN class0_role = 'C' THEN '9' ELSE '0' END AS sp FROM books) b USING (book_id)
    WHERE l.period + (l.day - 1) <= b.fy_end AND (starts_with(l.account, b.cp) OR starts_with(l.account, b.sp))
),
totals AS (
    SELECT book_id, account, account_type, sum(amount) AS balance,
           coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS paid,
           coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS charged
    FROM lines GROUP BY ALL
),
charges AS (
    SELECT book_id, account, fy_end - due AS days, amount,
           sum(amount) OVER (PARTITION BY book_id, account ORDER BY due, entry_id) AS up_to
    FROM lines WHERE amount > 0
),
unpaid AS (
    SELECT c.book_id, c.account, c.days, greatest(0, least(c.amount, c.up_to - t.paid)) AS rest
    FROM charges c JOIN totals t USING (book_id, account)
)
SELECT t.book_id, t.account, t.account_type, CAST(t.balance AS DECIMAL(19,2)) AS balance,
       CAST(coalesce(sum(rest) FILTER (WHERE days <= 0), 0) AS DECIMAL(19,2)) AS not_due,
       CAST(coalesce(sum(rest) FILTER (WHERE days BETWEEN 1 AND 30), 0) AS DECIMAL(19,2)) AS overdue_1_30,
       CAST(coalesce(sum(rest) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS DECIMAL(19,2)) AS overdue_31_60,
       CAST(coalesce(sum(rest) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS DECIMAL(19,2)) AS overdue_61_90,
       CAST(coalesce(sum(rest) FILTER (WHERE days > 90), 0) AS DECIMAL(19,2)) AS overdue_over_90,
       CAST(greatest(0, t.paid - t.charged) AS DECIMAL(19,2)) AS unapplied
FROM totals t LEFT JOIN unpaid u USING (book_id, account)
WHERE t.balance <> 0
GROUP BY t.book_id, t.account, t.account_type, t.balance, t.paid, t.charged
