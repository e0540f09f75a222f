-- Direct balances together with the control rollups, equal rows once.
SELECT DISTINCT * FROM ({{direct_balances}} UNION ALL {{control_balances}})
