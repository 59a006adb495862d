SELECT table_name, year, count(*) AS n_rows, sum(amount) AS amount
FROM (
    SELECT 'fact_sales' AS table_name, date_key // 10000 AS year, net_revenue AS amount
    FROM fact_sales
    UNION ALL SELECT 'budget_revenue', year, budgeted_revenue FROM budget_revenue
    UNION ALL SELECT 'budget_opex', year, budgeted_amount FROM budget_opex
    UNION ALL SELECT 'actual_opex', year, actual_amount FROM actual_opex
    UNION ALL SELECT 'dim_region', 0, NULL FROM dim_region
    UNION ALL SELECT 'dim_department', 0, NULL FROM dim_department
    UNION ALL SELECT 'dim_customer', 0, NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', 0, NULL FROM dim_product
)
GROUP BY table_name, year
