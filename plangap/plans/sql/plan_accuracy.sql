WITH derived AS (
    SELECT 'Revenue' AS area, region_id AS unit_id, month, budgeted_revenue AS amount
    FROM derived_revenue_plan
    UNION ALL
    SELECT 'OpEx', department_id, month, budgeted_amount FROM derived_opex_plan
),
compared AS (
    SELECT area, tolerance, actual AS a, unnest(['approved', 'derived']) AS plan,
           unnest([budget, amount]) AS b
    FROM cells JOIN derived USING (area, unit_id, month) WHERE n_lines > 0
)
SELECT area, plan, count(*) AS n_cells,
       count(*) FILTER (b <> 0 AND 100 * abs(a - b) > tolerance * abs(b)) AS n_flagged,
       sum(b) AS budget, sum(a) AS actual, sum(abs(a - b)) AS absolute_error,
       100 * (budget - actual) / nullif(actual, 0) AS bias_pct,
       100 * absolute_error / nullif(actual, 0) AS error_pct
FROM compared GROUP BY area, plan
