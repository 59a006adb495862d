SELECT area,
       if(abs(pct) > tolerance,
          CASE WHEN area = 'Revenue' THEN 'FLAG' WHEN pct > 0 THEN 'OVERSPEND'
          ELSE 'UNDERSPEND' END,
          '') AS exception_flag,
       count(*) AS n_cells
FROM cells GROUP BY ALL
