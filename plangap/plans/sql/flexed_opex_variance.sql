WITH activity AS (
    SELECT month, (100 * coalesce(sum(actual), 0))::HUGEINT AS sold,
           (100 * sum(budget))::HUGEINT AS aimed
    FROM both_sides WHERE area = 'Revenue' AND year = 2025 GROUP BY month HAVING sum(budget) > 0
)
SELECT unit_id AS department_id, month, budget, actual,
       coalesce(round((10 * budget_cents * sold // aimed)::DECIMAL(34, 0) * 0.001, 2), budget)
           AS flexed_budget,
       flexed_budget - budget AS volume_variance, actual - flexed_budget AS spending_variance
FROM cells LEFT JOIN activity USING (month) WHERE area = 'OpEx'
