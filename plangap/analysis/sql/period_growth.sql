WITH months AS (
    SELECT region_id, year, month, make_date(year, month, 1) AS start, sum(net_revenue) AS actual
    FROM two_years_of_sales GROUP BY ALL
)
SELECT m.region_id, m.year, m.month, m.actual,
       100 * (m.actual - p.actual) / nullif(p.actual, 0) AS mom_pct,
       100 * (m.actual - y.actual) / nullif(y.actual, 0) AS yoy_pct
FROM months m
LEFT JOIN months p ON p.region_id = m.region_id AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.region_id = m.region_id AND y.start = m.start - INTERVAL 1 YEAR
