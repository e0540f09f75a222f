-- The full row with the highest entry id in each book.
SELECT DISTINCT e.*
FROM entries e JOIN (SELECT book_id, max(entry_id) AS m FROM entries GROUP BY book_id) x
  ON e.book_id = x.book_id AND e.entry_id = x.m
