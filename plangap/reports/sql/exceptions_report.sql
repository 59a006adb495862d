SELECT area, unit_id, unit, month, shown_pct AS variance_pct
FROM cells WHERE abs(pct) > 10
ORDER BY abs(pct) DESC, area, unit_id, month
