WITH days AS (
    SELECT d::DATE AS full_date, month(d) AS month
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS series(d)
),
daily AS (
    SELECT region_id AS unit_id, sale_date AS full_date, sum(net_revenue) AS sold
    FROM sales GROUP BY ALL
)
SELECT unit_id AS region_id, full_date,
       round((10 * budget_cents * day(full_date) // day(last_day(full_date)))::DECIMAL(34,
           0) * 0.001, 2)
           AS mtd_budget,
       sum(coalesce(sold, 0)) OVER (PARTITION BY unit_id, month ORDER BY full_date) AS mtd_actual,
       mtd_actual - mtd_budget AS mtd_variance
FROM cells JOIN days USING (month) LEFT JOIN daily USING (unit_id, full_date) WHERE area = 'Revenue'
