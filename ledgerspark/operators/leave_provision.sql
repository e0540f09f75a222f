-- Paid-leave provision per payslip, prior leave year charged first.
WITH n AS (SELECT * FROM {{named_payslips}}),
s1 AS (
    SELECT n.*, open_prior_days_due - open_prior_days_taken AS o,
           CASE WHEN days_booked IS NULL OR open_prior_days_due - open_prior_days_taken IS NULL THEN NULL
                ELSE least(days_booked, open_prior_days_due - open_prior_days_taken) END AS u
    FROM n
),
s2 AS (
    SELECT s1.*, days_booked - u AS r, open_prior_days_taken + u AS pdt,
           open_prior_days_due - (open_prior_days_taken + u) AS pdl,
           open_days_due + days_accrued AS dd,
           leave_base * 0.1 + open_provision AS prov
    FROM s1
),
s3 AS (
    SELECT s2.*,
           open_days_taken + CASE WHEN pdl = 0 THEN r ELSE 0 END AS dt,
           CASE WHEN open_prior_days_due > 0 THEN open_prior_provision - open_prior_amount_taken - day_rate
                WHEN open_prior_days_due IS NULL THEN NULL ELSE 0 END AS ppl
    FROM s2
),
s4 AS (
    SELECT s3.*, open_amount_taken + CASE WHEN dt > 0 THEN day_rate ELSE 0 END AS amt,
           open_prior_amount_taken + CASE WHEN o > 0 THEN day_rate * u ELSE 0 END AS pat
    FROM s3
)
SELECT book_id, period, employee_id, name,
       CAST(open_prior_days_due AS DECIMAL(38,8)) AS prior_days_due,
       CAST(pdt AS DECIMAL(38,8)) AS prior_days_taken,
       CAST(pdl AS DECIMAL(38,8)) AS prior_days_left,
       CAST(open_prior_provision AS DECIMAL(38,8)) AS prior_provision,
       CAST(pat AS DECIMAL(38,8)) AS prior_amount_taken,
       CAST(ppl AS DECIMAL(38,8)) AS prior_provision_left,
       CAST(dd AS DECIMAL(38,8)) AS days_due,
       CAST(dt AS DECIMAL(38,8)) AS days_taken,
       CAST(dd - dt AS DECIMAL(38,8)) AS days_left,
       CAST(prov AS DECIMAL(38,8)) AS provision,
       CAST(amt AS DECIMAL(38,8)) AS amount_taken,
       CAST(prov - amt AS DECIMAL(38,8)) AS provision_left,
       CAST(prov - amt + ppl AS DECIMAL(38,8)) AS total_provision
FROM s4
