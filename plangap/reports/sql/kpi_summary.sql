SELECT coalesce(sum(actual - budget) FILTER (area = 'Revenue'), 0) AS revenue_variance,
       100 * revenue_variance / nullif(sum(budget) FILTER (area = 'Revenue'), 0)
           AS revenue_variance_pct,
       coalesce(sum(budget - actual) FILTER (area = 'OpEx'), 0) AS opex_variance_favorable,
       -100 * opex_variance_favorable / nullif(sum(budget) FILTER (area = 'OpEx'), 0)
           AS opex_variance_pct,
       count(*) FILTER (abs(pct) > tolerance) AS flagged_exceptions,
       count(*) AS n_cells
FROM cells
