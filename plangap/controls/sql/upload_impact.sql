WITH sent AS (
    SELECT * FROM valid_uploads
    QUALIFY row_number() OVER (PARTITION BY budget_id ORDER BY received_at DESC, line_id DESC) = 1
),
amounts AS (
    SELECT department_id, year, budgeted_amount AS old,
           if(budget_id IN (SELECT budget_id FROM sent), 0, budgeted_amount) AS new, 0 AS spent
    FROM budget_opex
    UNION ALL SELECT department_id, year, 0, budgeted_amount, 0 FROM sent
    UNION ALL SELECT department_id, year, 0, 0, actual_amount FROM actual_opex
),
years AS (
    SELECT department_id, sum(old) AS budget_before, sum(new) AS budget_after, sum(spent) AS actual,
           (10000 * (actual - budget_before)) / nullif(100 * budget_before, 0) AS old_pct,
           (10000 * (actual - budget_after)) / nullif(100 * budget_after, 0) AS new_pct
    FROM amounts JOIN dim_department USING (department_id) WHERE year = 2025 GROUP BY department_id
)
SELECT department_id, budget_before, budget_after, actual,
       if(abs(old_pct) > 5, if(old_pct > 0, 'OVERSPEND', 'UNDERSPEND'), '') AS flag_before,
       if(abs(new_pct) > 5, if(new_pct > 0, 'OVERSPEND', 'UNDERSPEND'), '') AS flag_after
FROM years WHERE budget_before <> budget_after
