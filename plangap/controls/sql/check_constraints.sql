SELECT 'fact_sales' AS table_name, 'primary_key' AS rule,
       count(*) - count(DISTINCT transaction_id) AS violations FROM fact_sales
UNION ALL SELECT 'budget_revenue', 'primary_key', count(*) - count(DISTINCT budget_id)
    FROM budget_revenue
UNION ALL SELECT 'budget_opex', 'primary_key', count(*) - count(DISTINCT budget_id) FROM budget_opex
UNION ALL SELECT 'actual_opex', 'primary_key', count(*) - count(DISTINCT actual_id) FROM actual_opex
UNION ALL SELECT 'dim_region', 'primary_key', count(*) - count(DISTINCT region_id) FROM dim_region
UNION ALL SELECT 'dim_department', 'primary_key', count(*) - count(DISTINCT department_id)
    FROM dim_department
UNION ALL SELECT 'dim_customer', 'primary_key', count(*) - count(DISTINCT customer_id)
    FROM dim_customer
UNION ALL SELECT 'dim_product', 'primary_key', count(*) - count(DISTINCT product_id)
    FROM dim_product

UNION ALL SELECT 'fact_sales', 'not_null', (SELECT count(*) FROM fact_sales) - count(*)
    FROM fact_sales WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'budget_revenue', 'not_null', (SELECT count(*) FROM budget_revenue) - count(*)
    FROM budget_revenue WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'budget_opex', 'not_null', (SELECT count(*) FROM budget_opex) - count(*)
    FROM budget_opex WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'actual_opex', 'not_null', (SELECT count(*) FROM actual_opex) - count(*)
    FROM actual_opex WHERE COLUMNS(* EXCLUDE (memo)) IS NOT NULL
UNION ALL SELECT 'dim_region', 'not_null', (SELECT count(*) FROM dim_region) - count(*)
    FROM dim_region WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'dim_department', 'not_null', (SELECT count(*) FROM dim_department) - count(*)
    FROM dim_department WHERE COLUMNS(* EXCLUDE (parent_id)) IS NOT NULL
UNION ALL SELECT 'dim_customer', 'not_null', (SELECT count(*) FROM dim_customer) - count(*)
    FROM dim_customer WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'dim_product', 'not_null', (SELECT count(*) FROM dim_product) - count(*)
    FROM dim_product WHERE COLUMNS(*) IS NOT NULL

UNION ALL SELECT 'fact_sales', 'foreign_key:date_key', count(date_key)
    FROM fact_sales ANTI JOIN two_years_of_sales USING (date_key)
UNION ALL SELECT 'fact_sales', 'foreign_key:product_id', count(product_id)
    FROM fact_sales ANTI JOIN dim_product USING (product_id)
UNION ALL SELECT 'fact_sales', 'foreign_key:region_id', count(region_id)
    FROM fact_sales ANTI JOIN dim_region USING (region_id)
UNION ALL SELECT 'fact_sales', 'foreign_key:customer_id', count(customer_id)
    FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
UNION ALL SELECT 'dim_customer', 'foreign_key:region_id', count(region_id)
    FROM dim_customer ANTI JOIN dim_region USING (region_id)
UNION ALL SELECT 'budget_revenue', 'foreign_key:region_id', count(region_id)
    FROM budget_revenue ANTI JOIN dim_region USING (region_id)
UNION ALL SELECT 'budget_opex', 'foreign_key:department_id', count(department_id)
    FROM budget_opex ANTI JOIN dim_department USING (department_id)
UNION ALL SELECT 'actual_opex', 'foreign_key:department_id', count(department_id)
    FROM actual_opex ANTI JOIN dim_department USING (department_id)

UNION ALL SELECT 'budget_revenue', 'one_row_per_cell',
    count(*) - count(DISTINCT (region_id, year, month)) FROM budget_revenue
UNION ALL SELECT 'budget_opex', 'one_row_per_cell',
    count(*) - count(DISTINCT (department_id, year, month)) FROM budget_opex
