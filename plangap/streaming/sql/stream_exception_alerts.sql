SELECT area, unit_id, month, budget, actual, pct AS variance_pct FROM cells WHERE abs(pct) > 10
