-- Default centre per account: the rule with the highest seq.
SELECT book_id, account, arg_max(centre, seq) AS centre
FROM cost_centre_rules
GROUP BY book_id, account
