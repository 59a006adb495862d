SELECT unit_id AS department_id, unit AS department_name, cost_center,
       round(u.budget)::BIGINT AS budget, round(u.actual)::BIGINT AS actual,
       round(u.actual - u.budget)::BIGINT AS variance_dollar, shown_pct AS variance_pct,
       if(abs(pct) > tolerance, if(pct > 0, 'OVERSPEND - FLAG', 'UNDERSPEND'), 'ON PLAN')
           AS exception_flag
FROM unit_years u WHERE area = 'OpEx'
ORDER BY shown_pct DESC NULLS LAST, unit_id
