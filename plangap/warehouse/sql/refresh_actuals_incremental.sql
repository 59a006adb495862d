WITH lines AS (
    SELECT *, least(strftime(make_timestamp(epoch_us(posted_at)), '%Y-%m'), '2026-01') AS batch
    FROM two_years_of_sales
)
SELECT region_id, year, month, count(*) AS n_lines, sum(net_revenue) AS actual,
       sum(net_revenue) FILTER (batch < '2025-10') AS opening_actual,
       (count(DISTINCT batch) FILTER (batch >= '2025-10'))::INT AS n_refreshes
FROM lines GROUP BY region_id, year, month
