SELECT 'Revenue' AS area, transaction_id AS row_id,
       first_value(transaction_id) OVER (
           PARTITION BY date_key, product_id, region_id, channel_id, customer_id, quantity,
               net_revenue
           ORDER BY posted_at, transaction_id
       ) AS original_id,
       net_revenue AS amount
FROM fact_sales QUALIFY row_id <> original_id
UNION ALL
SELECT 'OpEx', actual_id AS row_id,
       first_value(actual_id) OVER (
           PARTITION BY department_id, year, month, actual_amount,
               lower(trim(coalesce(memo, ''), ' '))
           ORDER BY posted_at, actual_id
       ) AS original_id,
       actual_amount
FROM actual_opex QUALIFY row_id <> original_id
