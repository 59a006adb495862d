WITH lines AS (
    SELECT transaction_id, f.gross_profit AS booked_profit,
           quantity * p.unit_price::DECIMAL(28, 2) AS gross,
           quantity * p.unit_cost::DECIMAL(28, 2) AS cost,
           10000 * (100 * discount_amt::DECIMAL(28, 2))::HUGEINT
               // nullif((100 * gross_revenue::DECIMAL(28, 2))::HUGEINT, 0) AS basis_points
    FROM fact_sales f JOIN dim_product p USING (product_id)
)
SELECT transaction_id, gross AS gross_revenue,
       round(gross * round(coalesce(basis_points, 0)::DECIMAL(28, 0) * 0.0001, 3), 2)
           AS discount_amt,
       gross - discount_amt AS net_revenue, cost AS total_cost, net_revenue - cost AS gross_profit,
       gross_profit - booked_profit AS profit_change
FROM lines
