SELECT unit_id AS department_id, unit AS department_name, month, round(c.budget)::BIGINT AS budget,
       round(c.actual)::BIGINT AS actual, round(c.actual - c.budget)::BIGINT AS variance_dollar,
       shown_pct AS variance_pct, if(abs(pct) > 10, 'FLAG', '') AS exception_flag
FROM cells c WHERE area = 'OpEx'
ORDER BY unit, month, unit_id
