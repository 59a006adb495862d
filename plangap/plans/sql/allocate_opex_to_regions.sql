WITH shares AS (
    SELECT region_id, weight / sum(weight) OVER () AS share, unnest(range(1, 13))::INT AS month
    FROM usable_weights WHERE year = 2025 AND weight > 0
),
income AS (
    SELECT unit_id AS region_id, month, coalesce(actual, 0) - coalesce(budget, 0) AS gap
    FROM both_sides WHERE area = 'Revenue' AND year = 2025
),
costs AS (
    SELECT month, sum(budget) AS budget, sum(actual) AS actual
    FROM both_sides WHERE area = 'OpEx' AND year = 2025 GROUP BY month
)
SELECT region_id, month, coalesce(gap, 0) AS revenue_variance,
       share * coalesce(budget, 0) AS allocated_budget,
       share * coalesce(actual, 0) AS allocated_actual,
       revenue_variance + allocated_budget - allocated_actual AS net_variance
FROM shares LEFT JOIN income USING (region_id, month) LEFT JOIN costs USING (month)
