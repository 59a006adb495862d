SELECT transaction_id, date_key, product_id, region_id, quantity, net_revenue, 'kept' AS origin
FROM fact_sales ANTI JOIN deciding_events USING (transaction_id)
UNION ALL
SELECT transaction_id, date_key, product_id, region_id, quantity, net_revenue,
       if(transaction_id IN (SELECT transaction_id FROM fact_sales), 'updated', 'inserted')
FROM deciding_events WHERE NOT is_void
