WITH latest_uploads AS (
    SELECT budget_id, department_id, year, month, budgeted_amount FROM valid_uploads
    QUALIFY row_number() OVER (PARTITION BY budget_id ORDER BY received_at DESC, line_id DESC) = 1
),
revised_plan AS (
    SELECT * FROM latest_uploads
    UNION ALL
    SELECT * FROM budget_opex ANTI JOIN latest_uploads USING (budget_id)
),
revised_cells AS (
    SELECT department_id AS unit_id, year, month, sum(budgeted_amount) AS budget_after
    FROM revised_plan GROUP BY ALL
)
SELECT 'OpEx' AS area, unit_id, year, month, budget AS budget_before, budget_after,
       coalesce(budget_after, 0) - coalesce(budget, 0) AS difference,
       CASE
           WHEN budget IS NULL THEN 'added'
           WHEN budget_after IS NULL THEN 'removed'
           WHEN budget_after > budget THEN 'raised'
           ELSE 'cut'
       END AS change
FROM (SELECT * FROM planned WHERE area = 'OpEx')
FULL JOIN revised_cells USING (unit_id, year, month)
WHERE budget IS DISTINCT FROM budget_after
