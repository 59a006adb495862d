SELECT transaction_id, net AS net_revenue, cost AS total_cost, net - cost AS gross_profit,
       net - f.net_revenue AS net_change
FROM (SELECT *, gross_revenue - discount_amt AS net, quantity * unit_cost AS cost FROM fact_sales) f
WHERE net <> f.net_revenue OR cost <> f.total_cost OR net - cost <> f.gross_profit
