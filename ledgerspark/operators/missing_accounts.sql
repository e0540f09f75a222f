-- Accounts of accepted postings not in the chart.
SELECT DISTINCT p.book_id, p.account
FROM postings p JOIN ({{reject_closed_periods}}) r ON r.seq = p.seq AND r.accepted
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.book_id = p.book_id AND a.account = p.account)
