-- Journal summary rows of every journal except the opening balances.
SELECT * FROM {{journal_summary}} WHERE journal <> 'AN'
