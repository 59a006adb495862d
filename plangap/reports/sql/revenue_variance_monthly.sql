SELECT unit_id AS region_id, unit AS region_name, month, round(c.budget)::BIGINT AS budget,
       round(c.actual)::BIGINT AS actual, round(c.actual - c.budget)::BIGINT AS variance_dollar,
       shown_pct AS variance_pct
FROM cells c WHERE area = 'Revenue'
ORDER BY unit, month, unit_id
