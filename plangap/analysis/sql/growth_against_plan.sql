WITH prior AS (
    SELECT region_id AS unit_id, sum(net_revenue) AS prior_actual
    FROM sales WHERE year = 2024 GROUP BY ALL
),
years AS (
    SELECT unit_id, sum(budget) AS budget, coalesce(sum(actual), 0) AS actual
    FROM both_sides JOIN units USING (area, unit_id)
    WHERE area = 'Revenue' AND year = 2025 GROUP BY unit_id HAVING count(n_plan_rows) > 0
)
SELECT unit_id AS region_id, prior_actual, budget, actual,
       100 * (budget / prior_actual - 1) AS planned_growth_pct,
       100 * (actual / prior_actual - 1) AS actual_growth_pct,
       actual_growth_pct - planned_growth_pct AS gap_points
FROM years JOIN prior USING (unit_id) WHERE prior_actual > 0
