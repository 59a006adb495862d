WITH channels AS (
    SELECT region_id, channel_id, (100 * sum(if(year = 2024, net_revenue, 0)))::HUGEINT AS c0,
           (100 * sum(if(year = 2025, net_revenue, 0)))::HUGEINT AS c1
    FROM two_years_of_sales GROUP BY region_id, channel_id
),
regions AS (
    SELECT region_id, nullif(sum(c0), 0) AS t0, nullif(sum(c1), 0) AS t1
    FROM channels GROUP BY region_id
)
SELECT region_id, channel_id, round(10000 * c0 // t0, -1) / 100 AS share_2024,
       round(10000 * c1 // t1, -1) / 100 AS share_2025,
       round(10000 * (c1 * t0 - c0 * t1) // (t0 * t1), -1) / 100 AS shift_points
FROM channels JOIN regions USING (region_id)
