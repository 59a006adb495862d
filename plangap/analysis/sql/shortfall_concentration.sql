WITH regions AS (
    SELECT unit_id AS region_id, budget - actual AS shortfall FROM unit_years WHERE area = 'Revenue'
),
ranked AS (
    SELECT region_id, row_number() OVER w AS position, shortfall,
           sum(shortfall) OVER w AS cumulative_shortfall
    FROM regions WHERE shortfall > 0 WINDOW w AS (ORDER BY shortfall DESC, region_id)
)
SELECT *, 100 * cumulative_shortfall / sum(shortfall) OVER () AS cumulative_share_pct,
       -100 * cumulative_shortfall / (SELECT sum(shortfall) FROM regions WHERE shortfall < 0)
           AS gains_cancelled_pct
FROM ranked
