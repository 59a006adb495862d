SELECT ['region_month', 'region', 'month', 'total'][grouping(unit_id, month) + 1] AS grain,
       unit_id AS region_id, month, sum(budget) AS budget, sum(actual) AS actual,
       100 * sum(gap_cents) / nullif(sum(budget_cents), 0) AS variance_pct,
       if(grouping(unit_id, month) = 0, 25, 10) AS threshold,
       (abs(variance_pct) > threshold) IS TRUE AS is_flagged
FROM cells WHERE area = 'Revenue' GROUP BY CUBE (unit_id, month) HAVING count(*) > 0
