WITH steps AS (
    SELECT unit_id, month, pct,
           (lag(month) OVER w = month::BIGINT - 1 AND pct > lag(pct) OVER w) IS TRUE AS rose
    FROM cells WHERE area = 'OpEx' WINDOW w AS (PARTITION BY unit_id ORDER BY month)
),
runs AS (
    SELECT *, count(*) FILTER (NOT rose) OVER (PARTITION BY unit_id ORDER BY month) AS run
    FROM steps
)
SELECT unit_id AS department_id, min(month) AS first_month, max(month) AS last_month,
       last_month - first_month AS rises, arg_max(pct, month) - arg_min(pct, month) AS total_rise
FROM runs GROUP BY unit_id, run HAVING rises >= 3
