-- Audit cycle of every chart row.
WITH lookup_keys AS (SELECT row_number() OVER () AS rid, book_id, account FROM accounts)
SELECT book_id, account, cycle, cycle_label, last_attachment FROM {{cycle_lookup}}
