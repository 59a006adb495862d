WITH latest AS (
    SELECT region_id AS unit_id, year, month, max(posted_at) AS last_posted_at
    FROM sales GROUP BY ALL
)
SELECT unit_id AS region_id, month, budget, actual, n_lines, last_posted_at, pct AS variance_pct
FROM cells LEFT JOIN latest USING (unit_id, year, month) WHERE area = 'Revenue'
