SELECT transaction_id, sale_date, region_id, customer_id, net_revenue
FROM sales WHERE sale_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
