-- Highest attachment-note index per chart row, 1 when none.
SELECT a.book_id, a.account, CAST(coalesce(n.m, 1) AS BIGINT) AS last_index
FROM accounts a LEFT JOIN (SELECT book_id, account, max(note_index) AS m FROM review_notes
                           WHERE note_type = 3 GROUP BY book_id, account) n
  ON n.book_id = a.book_id AND n.account = a.account
