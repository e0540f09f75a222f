-- The leave provision as report text: dd/MM/yyyy periods, measures rounded
-- half-even to 2 places with a decimal comma and one trailing zero dropped,
-- empty text for a null measure.
WITH p AS (SELECT * FROM {{leave_provision}})
SELECT book_id, strftime(period, '%d/%m/%Y') AS period, employee_id, name,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(prior_days_due, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS prior_days_due,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(prior_days_taken, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS prior_days_taken,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(prior_days_left, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS prior_days_left,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(prior_provision, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS prior_provision,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(prior_amount_taken, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS prior_amount_taken,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(prior_provision_left, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS prior_provision_left,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(days_due, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS days_due,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(days_taken, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS days_taken,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(days_left, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS days_left,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(provision, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS provision,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(amount_taken, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS amount_taken,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(provision_left, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS provision_left,
       coalesce(replace(regexp_replace(CAST(CAST(round_even(total_provision, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1'), '.', ','), '') AS total_provision
FROM p
