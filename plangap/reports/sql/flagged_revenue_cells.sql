SELECT unit_id AS region_id, month, budget, actual,
       if(abs(pct) > 10, 'FLAG', 'OK') AS exception_flag
FROM cells WHERE area = 'Revenue'
