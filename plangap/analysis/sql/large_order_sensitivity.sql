WITH largest AS (
    SELECT region_id AS unit_id, year, month, list_sum(max(net_revenue, 2)) AS top_two
    FROM sales GROUP BY ALL
)
SELECT unit_id AS region_id, month, n_lines, top_two, pct AS variance_pct,
       100 * (actual - top_two - budget) / budget AS variance_pct_without,
       actual - top_two <= 1.1 * budget AS is_explained
FROM cells JOIN largest USING (unit_id, year, month)
WHERE area = 'Revenue' AND budget > 0 AND actual > 1.1 * budget
