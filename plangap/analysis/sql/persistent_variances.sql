WITH sides AS (
    SELECT *, if(abs(pct) > tolerance, sign(gap_cents), 0) AS side FROM cells
),
steps AS (
    SELECT *, (lag(month) OVER w = month::BIGINT - 1 AND lag(side) OVER w = side) IS TRUE AS goes_on
    FROM sides WINDOW w AS (PARTITION BY area, unit_id ORDER BY month)
),
runs AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY area, unit_id ORDER BY month) AS run
    FROM steps
)
SELECT area, unit_id, min(month) AS first_month, max(month) AS last_month,
       sum(polarity * (actual - budget)) AS favorable_variance
FROM runs WHERE side <> 0 GROUP BY area, unit_id, run HAVING count(*) >= 3
