WITH budgets AS (
    SELECT 'Revenue' AS area, region_id AS unit_id, sum(budgeted_revenue) AS budget
    FROM derived_revenue_plan GROUP BY ALL
    UNION ALL
    SELECT 'OpEx', department_id, sum(budgeted_amount) FROM derived_opex_plan GROUP BY ALL
),
actuals AS (
    SELECT area, unit_id, sum(actual) AS actual FROM booked WHERE year = 2025 GROUP BY ALL
)
SELECT area, unit_id, budget, actual,
       (10000 * (actual - budget)) / nullif(100 * budget, 0) AS variance_pct,
       if(area = 'Revenue',
          if(abs(variance_pct) > 10, 'FLAG', 'OK'),
          if(abs(variance_pct) > 5, if(variance_pct > 0, 'OVERSPEND - FLAG', 'UNDERSPEND'),
              'ON PLAN'))
           AS exception_flag
FROM budgets JOIN actuals USING (area, unit_id) JOIN units USING (area, unit_id)
