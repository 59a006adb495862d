SELECT ['region_month', 'region', 'month'][grouping(region_id, month) + 1] AS grain,
       region_id, month, count(*) AS n_lines, sum(net_revenue) AS actual
FROM sales WHERE year = 2025 GROUP BY GROUPING SETS ((region_id), (month), (region_id, month))
