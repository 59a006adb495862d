SELECT transaction_id, sale_date AS full_date, quarter(sale_date)::INT AS quarter,
       strftime(sale_date, '%Y-%m') AS year_month, region_name, country, product_name, category,
       customer_name, segment, net_revenue
FROM two_years_of_sales
JOIN dim_region USING (region_id)
JOIN dim_product USING (product_id)
LEFT JOIN dim_customer USING (customer_id)
