-- Every ledger account classified by its first character and the book's prefixes.
WITH used AS (SELECT DISTINCT book_id, account FROM entries),
s AS ({{book_settings}}),
k AS (
    SELECT u.book_id, u.account,
           CASE WHEN starts_with(u.account, coalesce(s.supplier_prefix, '0')) THEN 'F'
                WHEN starts_with(u.account, coalesce(s.customer_prefix, '9')) THEN 'C'
                WHEN substr(u.account, 1, 1) IN ('1','2','3','4','5','6','7') THEN 'G' END AS account_type,
           coalesce(s.supplier_control, '40100000') AS sc, coalesce(s.customer_control, '41100000') AS cc
    FROM used u LEFT JOIN s USING (book_id)
)
SELECT book_id, account, account_type IS NOT NULL AS valid, account_type,
       CASE account_type WHEN 'F' THEN sc WHEN 'C' THEN cc WHEN 'G' THEN '' END AS control_account
FROM k
