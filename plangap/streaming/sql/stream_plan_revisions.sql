WITH versions AS (
    SELECT 'Revenue' AS area, * RENAME (region_id AS unit_id, budgeted_revenue AS amount)
    FROM (FROM revenue_revisions UNION ALL BY NAME FROM budget_revenue)
    UNION ALL BY NAME
    SELECT 'OpEx' AS area, * RENAME (department_id AS unit_id, budgeted_amount AS amount)
    FROM (FROM opex_revisions UNION ALL BY NAME FROM budget_opex)
),
in_force AS (
    SELECT * FROM versions
    WHERE budget_id IS NOT NULL AND (revision_id IS NULL OR is_removed OR (
        month BETWEEN 1 AND 12 AND unit_id IS NOT NULL AND year IS NOT NULL AND amount IS NOT NULL))
    QUALIFY row_number() OVER (
        PARTITION BY area, budget_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
),
revised AS (
    SELECT area, unit_id, year, month, sum(amount) AS amount
    FROM in_force WHERE is_removed IS NOT TRUE AND year = 2025 GROUP BY ALL
)
SELECT area, unit_id, month, both_sides.budget AS approved_budget, amount AS budget,
       coalesce(both_sides.actual, 0) AS actual,
       100 * (coalesce(both_sides.actual, 0) - amount) / nullif(amount, 0) AS variance_pct,
       amount <> 0 AND 10 * abs(coalesce(both_sides.actual, 0) - amount) > abs(amount) AS is_alert
FROM revised JOIN units USING (area, unit_id)
LEFT JOIN both_sides USING (area, unit_id, year, month)
WHERE area = 'Revenue' OR n_lines > 0
