SELECT area, unit_id, month, budget, actual, actual - budget AS variance_dollar, pct AS variance_pct
FROM cells
