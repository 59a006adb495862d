SELECT 'budget_revenue' AS export_name, budget_id AS row_id, region_id AS unit_id, month,
       budgeted_revenue AS amount
FROM budget_revenue WHERE year = 2025
UNION ALL
SELECT 'budget_opex', budget_id, department_id, month, budgeted_amount
FROM budget_opex WHERE year = 2025
UNION ALL
SELECT 'actual_opex', actual_id, department_id, month, actual_amount
FROM actual_opex WHERE year = 2025
UNION ALL
SELECT 'actual_revenue_by_region_month', 0, unit_id, month, actual
FROM booked WHERE area = 'Revenue' AND year = 2025
