WITH years AS (
    SELECT area, unit_id, sum(budget) AS budget,
           coalesce(sum(s.budget) FILTER (month <= 9), 0) AS ytd_budget,
           coalesce(sum(actual) FILTER (month <= 9), 0) AS ytd_actual
    FROM both_sides s JOIN units USING (area, unit_id)
    WHERE year = 2025 AND month BETWEEN 1 AND 12 GROUP BY area, unit_id
)
SELECT *, ytd_actual + budget - ytd_budget AS outlook,
       budget * ytd_actual / nullif(ytd_budget, 0) AS run_rate_outlook
FROM years WHERE budget IS NOT NULL
