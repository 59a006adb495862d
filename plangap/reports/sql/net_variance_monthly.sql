WITH company AS (
    SELECT area, month, sum(budget) AS budget, sum(actual) AS actual
    FROM both_sides WHERE year = 2025 GROUP BY ALL
)
SELECT month, round(r.budget)::BIGINT AS budget_revenue, round(r.actual)::BIGINT AS actual_revenue,
       round(r.actual - r.budget)::BIGINT AS revenue_variance,
       round(o.budget)::BIGINT AS budget_opex, round(o.actual)::BIGINT AS actual_opex,
       round(o.budget - o.actual)::BIGINT AS opex_variance_favorable,
       round((r.actual - o.actual) - (r.budget - o.budget))::BIGINT AS net_variance_vs_plan
FROM company r JOIN company o USING (month)
WHERE r.area = 'Revenue' AND o.area = 'OpEx' AND net_variance_vs_plan IS NOT NULL
ORDER BY month
