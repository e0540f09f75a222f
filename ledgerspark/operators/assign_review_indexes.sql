-- Note index of each filing request (type-1 note) after the account's last attachment.
SELECT r.book_id, r.account, r.note_index AS request_index,
       CAST(coalesce(n.m, 1) + row_number() OVER (PARTITION BY r.book_id, r.account ORDER BY r.note_index) AS BIGINT) AS note_index
FROM review_notes r
LEFT JOIN (SELECT book_id, account, max(note_index) AS m FROM review_notes WHERE note_type = 3 GROUP BY book_id, account) n
  ON n.book_id = r.book_id AND n.account = r.account
WHERE r.note_type = 1
