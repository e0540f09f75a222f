-- Voucher balances nested per (book, journal, account), sorted nulls first.
SELECT book_id, journal, account, account_label,
       list(struct_pack(voucher := voucher, period := period, balance := balance)
            ORDER BY voucher ASC NULLS FIRST, period ASC NULLS FIRST, balance ASC NULLS FIRST) AS vouchers
FROM ({{voucher_balances}})
GROUP BY book_id, journal, account, account_label
