-- Gap-free ids per book in seq order, continuing from the highest stored id.
WITH p AS ({{prepared_postings}}),
last_ids AS (SELECT book_id, max(entry_id) AS m FROM entries GROUP BY book_id)
SELECT p.seq, p.book_id,
       CAST(coalesce(l.m, 0) + 1 + coalesce(sum(p.lines) OVER (PARTITION BY p.book_id ORDER BY p.seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS entry_id,
       CAST(p.lines AS INTEGER) AS lines
FROM p LEFT JOIN last_ids l USING (book_id)
