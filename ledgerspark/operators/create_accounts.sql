-- Chart rows for posting accounts missing from the chart; invalid numbers refused.
WITH new AS (
    SELECT DISTINCT p.book_id, p.account FROM postings p
    WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.book_id = p.book_id AND a.account = p.account)
),
k AS (
    SELECT n.book_id, n.account,
           CASE WHEN starts_with(n.account, coalesce(s.supplier_prefix, '0')) THEN 'F'
                WHEN starts_with(n.account, coalesce(s.customer_prefix, '9')) THEN 'C'
                WHEN substr(n.account, 1, 1) IN ('1','2','3','4','5','6','7') THEN 'G' END AS account_type,
           coalesce(s.supplier_control, '40100000') AS sc, coalesce(s.customer_control, '41100000') AS cc
    FROM new n LEFT JOIN ({{book_settings}}) s USING (book_id)
)
SELECT book_id, account, account_type IS NOT NULL AS created, account_type,
       CASE account_type WHEN 'F' THEN sc WHEN 'C' THEN cc WHEN 'G' THEN '' END AS control_account,
       CASE WHEN account_type IS NOT NULL THEN CAST(0 AS DECIMAL(19,2)) END AS debit,
       CASE WHEN account_type IS NOT NULL THEN CAST(0 AS DECIMAL(19,2)) END AS credit,
       CASE WHEN account_type IS NOT NULL THEN CAST(0 AS DECIMAL(19,2)) END AS debit_after_year,
       CASE WHEN account_type IS NOT NULL THEN CAST(0 AS DECIMAL(19,2)) END AS credit_after_year,
       CASE WHEN account_type IS NOT NULL THEN CAST(0 AS BIGINT) END AS entry_count,
       CASE WHEN account_type IS NOT NULL THEN 'AA' END AS next_letter
FROM k
