SELECT area, threshold, count(*) AS n_cells, count(*) FILTER (abs(pct) > threshold) AS n_flagged,
       coalesce(sum(abs(actual - budget)) FILTER (abs(pct) > threshold), 0) AS flagged_variance
FROM (SELECT *, unnest(range(5, 101, 5))::INT AS threshold FROM cells)
GROUP BY area, threshold
