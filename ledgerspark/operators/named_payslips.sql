-- Distinct payslips with "birth_name first_name" of each matching employee.
SELECT p.book_id, p.period, p.employee_id,
       coalesce(e.birth_name, '') || ' ' || coalesce(e.first_name, '') AS name,
       p.leave_base, p.days_accrued, p.day_rate, p.days_booked, p.open_days_due, p.open_days_taken,
       p.open_provision, p.open_amount_taken, p.open_prior_days_due, p.open_prior_days_taken,
       p.open_prior_provision, p.open_prior_amount_taken
FROM (SELECT DISTINCT * FROM payslips) p
LEFT JOIN employees e ON e.book_id = p.book_id AND e.employee_id = p.employee_id
