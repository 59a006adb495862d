SELECT area, unit, month, budget, actual, actual - budget AS variance_dollar, pct AS variance_pct,
       if(abs(pct) > tolerance,
          CASE WHEN area = 'Revenue' THEN 'FLAG' WHEN pct > 0 THEN 'OVERSPEND'
          ELSE 'UNDERSPEND' END,
          '') AS exception_flag
FROM cells
