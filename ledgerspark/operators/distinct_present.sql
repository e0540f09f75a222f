-- Distinct rows of the current presence list.
SELECT DISTINCT * FROM {{employees_present}}
