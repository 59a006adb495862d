SELECT area, unit_id, unit, sum(budget) AS budget, sum(actual) AS actual,
       100 * sum(gap_cents) / nullif(sum(budget_cents), 0) AS variance_pct
FROM cells GROUP BY area, unit_id, unit
