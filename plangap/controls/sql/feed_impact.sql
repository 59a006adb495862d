WITH moves AS (
    SELECT region_id, date_key, -net_revenue AS amount
    FROM sales SEMI JOIN deciding_events USING (transaction_id)
    UNION ALL
    SELECT region_id, date_key, net_revenue FROM deciding_events WHERE NOT is_void
),
changes AS (
    SELECT region_id AS unit_id, date_key // 100 % 100 AS month, sum(amount) AS change
    FROM moves WHERE date_key // 10000 = 2025 GROUP BY ALL
)
SELECT unit_id AS region_id, month, budget, actual AS actual_before,
       actual + change AS actual_after,
       if(abs(pct) > 10, 'FLAG', '') AS flag_before,
       if(budget <> 0 AND abs(actual_after - budget) > 0.1 * abs(budget), 'FLAG', '') AS flag_after
FROM cells JOIN changes USING (unit_id, month) WHERE area = 'Revenue' AND change <> 0
