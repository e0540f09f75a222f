-- Each book's chart rows with label, stored entry count and next matching letter.
SELECT book_id, account, account_label, entry_count, next_letter
FROM accounts
