-- Consecutive references per (book, cycle) after the cycle's counter.
WITH chart_cycles AS ({{account_cycles}}),
req AS (
    SELECT r.book_id, r.account, r.note_index AS request_index, c.cycle, c.last_attachment
    FROM review_notes r
    JOIN (SELECT DISTINCT * FROM chart_cycles) c ON c.book_id = r.book_id AND c.account = r.account
    WHERE r.note_type = 1 AND c.cycle IS NOT NULL
)
SELECT book_id, account, request_index, cycle,
       CAST(last_attachment + row_number() OVER (PARTITION BY book_id, cycle ORDER BY account, request_index) AS BIGINT) AS number,
       cycle || 'P-' || CAST(last_attachment + row_number() OVER (PARTITION BY book_id, cycle ORDER BY account, request_index) AS VARCHAR) AS note_ref
FROM req
