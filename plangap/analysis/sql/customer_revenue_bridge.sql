WITH customers AS (
    SELECT customer_id, sum(if(year = 2024, net_revenue, 0)) AS old,
           sum(if(year = 2025, net_revenue, 0)) AS new,
           CASE WHEN customer_id IS NULL THEN 'anonymous' WHEN min(year) = 2025 THEN 'new'
                WHEN max(year) = 2024 THEN 'lost'
                ELSE ['shrunk', 'flat', 'grown'][sign(new - old) + 2]
           END AS movement
    FROM two_years_of_sales GROUP BY customer_id
)
SELECT segment, movement, count(customer_id) AS n_customers,
       sum(old) AS revenue_2024, sum(new) AS revenue_2025
FROM customers LEFT JOIN dim_customer USING (customer_id) GROUP BY segment, movement
