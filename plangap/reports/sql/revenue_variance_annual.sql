SELECT unit_id AS region_id, unit AS region_name, round(u.budget)::BIGINT AS budget,
       round(u.actual)::BIGINT AS actual, round(u.actual - u.budget)::BIGINT AS variance_dollar,
       shown_pct AS variance_pct, if(abs(pct) > tolerance, 'FLAG', 'OK') AS exception_flag
FROM unit_years u WHERE area = 'Revenue'
ORDER BY shown_pct NULLS FIRST, unit_id
