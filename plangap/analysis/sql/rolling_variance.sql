WITH months AS (
    SELECT * FROM cells_of_all_years
    WHERE area = 'Revenue' AND year IN (2024, 2025) AND month BETWEEN 1 AND 12
)
SELECT unit_id AS region_id, c.year, c.month, count(*)::INT AS n_months,
       sum(e.budget) AS rolling_budget, sum(e.actual) AS rolling_actual,
       100 * (rolling_actual - rolling_budget) / nullif(rolling_budget, 0) AS rolling_variance_pct
FROM months c JOIN months e USING (unit_id)
WHERE 12 * (c.year - e.year) + c.month - e.month BETWEEN 0 AND 2
GROUP BY unit_id, c.year, c.month
