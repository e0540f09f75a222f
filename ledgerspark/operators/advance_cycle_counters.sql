-- Cycles with their counter raised to the highest number issued.
SELECT c.seq, c.book_id, c.cycle, c.template, c.cycle_label,
       CAST(coalesce(i.m, c.last_attachment) AS BIGINT) AS last_attachment, c.account_list
FROM cycles c
LEFT JOIN (SELECT book_id, cycle, max(number) AS m FROM {{assign_review_refs}} GROUP BY book_id, cycle) i
  ON i.book_id = c.book_id AND i.cycle = c.cycle
