-- One settings row per book: "no date" values nulled, default control
-- accounts, supplier/customer prefixes swapped when class0_role is 'C'.
SELECT book_id, company_name,
       nullif(fy_start, DATE '1899-12-30') AS fy_start,
       nullif(fy_end, DATE '1899-12-30') AS fy_end,
       nullif(validated_through, DATE '1899-12-30') AS validated_through,
       nullif(closed_through, DATE '1899-12-30') AS closed_through,
       nullif(exit_date, DATE '1899-12-30') AS exit_date,
       coalesce(supplier_control, '40100000') AS supplier_control,
       coalesce(customer_control, '41100000') AS customer_control,
       CASE WHEN class0_role IS NOT DISTINCT FROM 'C' THEN '9' ELSE '0' END AS supplier_prefix,
       CASE WHEN class0_role IS NOT DISTINCT FROM 'C' THEN '0' ELSE '9' END AS customer_prefix
FROM books
