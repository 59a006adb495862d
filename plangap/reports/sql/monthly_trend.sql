SELECT month, sum(budget) AS budget, sum(actual) AS actual
FROM both_sides WHERE area = 'Revenue' AND year = 2025 GROUP BY month
