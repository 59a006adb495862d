SELECT country, year, ((month - 1) // 3 + 1)::INT AS quarter, sum(s.budget) AS budget,
       coalesce(sum(s.actual), 0) AS actual, count(n_lines) > 0 AS has_actuals,
       100 * (coalesce(sum(s.actual), 0) - sum(s.budget)) / nullif(sum(s.budget), 0) AS variance_pct
FROM both_sides s JOIN dim_region ON region_id = unit_id
WHERE area = 'Revenue' AND year IN (2024, 2025) AND month BETWEEN 1 AND 12
GROUP BY country, year, quarter HAVING count(n_plan_rows) > 0
