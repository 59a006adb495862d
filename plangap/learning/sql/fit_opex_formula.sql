WITH months AS (
    SELECT department_id, month, month >= 10 AS is_late, sum(actual_amount)::DOUBLE AS spend
    FROM actual_opex WHERE year = 2025 AND month BETWEEN 1 AND 12 GROUP BY ALL
),
sides AS (
    SELECT department_id, is_late, count(*) AS n, avg(month) AS x, avg(spend) AS y,
           regr_sxx(spend, month) AS sxx, regr_sxy(spend, month) AS sxy
    FROM months GROUP BY ALL
),
fits AS (
    SELECT department_id, (e.sxy + l.sxy) / (e.sxx + l.sxx) AS slope, e.y - slope * e.x AS base,
           l.y - slope * l.x - base AS step
    FROM sides e JOIN sides l USING (department_id) WHERE NOT e.is_late AND l.is_late AND e.n >= 2
),
errors AS (
    SELECT department_id, base, slope, step, count(*)::INT AS n_months,
           sqrt(avg((base + slope * month + if(is_late, step, 0) - spend) ** 2)) AS error
    FROM months JOIN fits USING (department_id) GROUP BY ALL
)
SELECT department_id, n_months, if(abs(base) < 0.001, 0, base) AS base_amount,
       if(abs(slope) < 0.001, 0, slope) AS monthly_slope,
       if(abs(step) < 0.001, 0, step) AS step_amount,
       if(error < 0.001, 0, error) AS rmse
FROM errors
