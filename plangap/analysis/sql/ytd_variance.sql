SELECT c.unit_id AS department_id, c.year, c.month, sum(e.budget) AS ytd_budget,
       sum(e.actual) AS ytd_actual, ytd_actual - ytd_budget AS ytd_variance,
       100 * ytd_variance / nullif(ytd_budget, 0) AS ytd_variance_pct
FROM cells_of_all_years c JOIN cells_of_all_years e USING (area, unit_id, year)
WHERE area = 'OpEx' AND e.month <= c.month GROUP BY c.unit_id, c.year, c.month
