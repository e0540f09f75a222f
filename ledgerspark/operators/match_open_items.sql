-- Which payment settles how much of which charge: charges by due date and payments
-- by date, each laid end to end, overlap where one settles the other.
WITH lines AS (
    SELECT l.book_id, l.account, l.entry_id, CAST(l.period + (l.day - 1) AS DATE) AS entry_date,
           CAST(coalesce(nullif(l.simple_due_date, DATE '1899-12-30'), l.period + (l.day - 1)) AS DATE) AS due,
           CASE WHEN starts_with(l.account, b.cp) THEN l.debit - l.credit ELSE l.credit - l.debit END AS amount
    FROM (SELECT DISTINCT ON (book_id, entry_id) * FROM entries WHERE line_type = 'E') l
    JOIN (SELECT book_id, nullif(fy_end, DATE '1899-12-30') AS fy_end,
                 CASE WHEN class0_role = 'C' THEN '0' ELSE '9' END AS cp,
                 CASE WHEN class0_role = 'C' THEN '9' ELSE '0' END AS sp FROM books) b USING (book_id)
    WHERE l.period + (l.day - 1) <= b.fy_end AND (starts_with(l.account, b.cp) OR starts_with(l.account, b.sp))
),
charges AS (
    SELECT *, sum(amount) OVER (PARTITION BY book_id, account ORDER BY due, entry_id) AS ends FROM lines WHERE amount > 0
),
payments AS (
    SELECT *, sum(-amount) OVER (PARTITION BY book_id, account ORDER BY entry_date, entry_id) AS ends FROM lines WHERE amount < 0
),
matches AS (
    SELECT c.book_id, c.account, c.entry_id AS charge_id, p.entry_id AS payment_id, greatest(c.ends - c.amount, p.ends + p.amount) AS begins,
           CAST(least(c.ends, p.ends) - greatest(c.ends - c.amount, p.ends + p.amount) AS DECIMAL(19,2)) AS amount
    FROM charges c JOIN payments p USING (book_id, account)
    WHERE c.ends - c.amount < p.ends AND p.ends + p.amount < c.ends
),
firsts AS (
    SELECT book_id, account, CASE WHEN regexp_full_match(max(next_letter), '[A-Z]+') THEN max(next_letter) ELSE 'AA' END AS letter
    FROM accounts GROUP BY ALL
),
numbered AS (
    SELECT m.*, row_number() OVER (PARTITION BY m.book_id, m.account ORDER BY begins) - 1
                + CAST(list_sum(list_transform(range(length(coalesce(f.letter, 'AA'))),
                       lambda i: (ord(coalesce(f.letter, 'AA')[CAST(i + 1 AS INTEGER)]) - 64) * 26 ** (length(coalesce(f.letter, 'AA')) - 1 - i))) AS BIGINT) AS n
    FROM matches m LEFT JOIN firsts f USING (book_id, account)
)
SELECT book_id, account,
       CASE WHEN n > 18278 THEN chr(CAST(65 + (n - 18279) // 17576 % 26 AS INTEGER)) ELSE '' END
       || CASE WHEN n > 702 THEN chr(CAST(65 + (n - 703) // 676 % 26 AS INTEGER)) ELSE '' END
       || CASE WHEN n > 26 THEN chr(CAST(65 + (n - 27) // 26 % 26 AS INTEGER)) ELSE '' END
       || chr(CAST(65 + (n - 1) % 26 AS INTEGER)) AS letter,
       charge_id, payment_id, amount
FROM numbered
