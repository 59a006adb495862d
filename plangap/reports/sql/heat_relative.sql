WITH anchors AS (
    SELECT area, min(pct) AS low, if(area = 'OpEx', 0, median(pct)) AS mid, max(pct) AS high
    FROM cells GROUP BY area
)
SELECT area, unit_id, month, pct AS variance_pct,
       if(pct = mid, 0, polarity * (pct - mid) / if(pct > mid, high - mid, mid - low)) AS heat
FROM cells JOIN anchors USING (area)
