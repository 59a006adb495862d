WITH products AS (
    SELECT region_id, product_id, round(1.10 * sum(if(year = 2024, net_revenue, 0)), 2) AS baseline,
           sum(if(year = 2025, net_revenue, 0)) AS product_actual, product_actual - baseline AS gap
    FROM two_years_of_sales
    WHERE region_id IN (SELECT unit_id FROM unit_years WHERE area = 'Revenue' AND abs(pct) > 10)
    GROUP BY region_id, product_id
)
SELECT region_id,
       row_number() OVER (PARTITION BY region_id ORDER BY abs(gap) DESC, product_id)::INT
           AS position,
       product_id, baseline, product_actual, gap
FROM products QUALIFY position <= 5
