WITH years AS (
    SELECT area, polarity, unit_id, unit, sum(budget) AS budget, sum(actual) AS actual,
           100 * sum(gap_cents) / nullif(sum(budget_cents), 0) AS pct
    FROM cells GROUP BY area, polarity, unit_id, unit
),
anchors AS (
    SELECT area, min(pct) AS low, if(area = 'OpEx', 0, median(pct)) AS mid, max(pct) AS high
    FROM years GROUP BY area
)
SELECT area, unit_id, unit, budget, actual, pct AS variance_pct,
       if(pct = mid, 0, polarity * (pct - mid) / if(pct > mid, high - mid, mid - low)) AS heat
FROM years JOIN anchors USING (area)
