SELECT ['category_segment', 'category', 'segment', 'total'][grouping(category, segment) + 1]
       AS grain,
       year, month, category, segment, count(DISTINCT customer_id) AS n_customers,
       sum(net_revenue) AS revenue,
       100 * sum(discount_amt) / nullif(sum(gross_revenue), 0) AS discount_pct,
       100 * sum(gross_profit) / nullif(revenue, 0) AS margin_pct
FROM two_years_of_sales
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_customer USING (customer_id)
GROUP BY year, month, CUBE (category, segment)
