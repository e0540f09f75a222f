-- The ledger without its class-8 (off-balance-sheet) lines.
SELECT * FROM entries WHERE NOT coalesce(starts_with(account, '8'), false)
