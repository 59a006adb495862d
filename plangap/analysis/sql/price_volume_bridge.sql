WITH products AS (
    SELECT region_id,
           sum(if(year = 2024, quantity, 0)) AS q0, sum(if(year = 2024, net_revenue, 0)) AS r0,
           sum(if(year = 2025, quantity, 0)) AS q1, sum(if(year = 2025, net_revenue, 0)) AS r1,
           q0 > 0 AND q1 > 0 AS continues
    FROM two_years_of_sales GROUP BY region_id, product_id
),
steps AS (
    SELECT region_id, sum(r0) AS old, sum(r1) AS new,
           round((sum(q1) * (1000 * sum(r0))::HUGEINT // sum(q0))::DECIMAL(34, 0) * 0.001, 2) AS a,
           sum(round((q1 * (1000 * r0)::HUGEINT // q0)::DECIMAL(34, 0) * 0.001, 2)) AS b
    FROM products WHERE continues GROUP BY region_id
)
SELECT region_id, sum(r0) AS revenue_2024, sum(r1) AS revenue_2025,
       coalesce(a - old, 0) AS volume_effect, coalesce(b - a, 0) AS mix_effect,
       coalesce(new - b, 0) AS price_effect, sum(if(continues, 0, r1 - r0)) AS range_effect
FROM products LEFT JOIN steps USING (region_id) GROUP BY region_id, old, new, a, b
