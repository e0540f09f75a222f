-- Each book's journal codes as its ledger lines use them.
SELECT DISTINCT book_id, journal
FROM entries
WHERE journal IS NOT NULL
