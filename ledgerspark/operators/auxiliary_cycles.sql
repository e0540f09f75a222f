-- Marked cycle of every supplier ('0') and customer ('9') chart account.
WITH lookup_keys AS (SELECT row_number() OVER () AS rid, book_id, account FROM accounts
                     WHERE substr(account, 1, 1) IN ('0', '9'))
SELECT book_id, account, cycle, cycle_label, last_attachment FROM {{cycle_lookup}}
