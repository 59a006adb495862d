SELECT unit_id AS department_id, month, budget, actual,
       if(abs(pct) > 5, if(pct > 0, 'OVERSPEND - FLAG', 'UNDERSPEND'), 'ON PLAN') AS exception_flag
FROM cells WHERE area = 'OpEx'
