-- The opening-balance journal's single summary row per book.
SELECT * FROM {{journal_summary}} WHERE journal = 'AN'
