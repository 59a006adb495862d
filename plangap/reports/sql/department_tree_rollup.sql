WITH RECURSIVE branch AS (
    SELECT department_id AS head, department_id AS member FROM dim_department
    UNION
    SELECT head, department_id FROM branch JOIN dim_department ON parent_id = member
),
levels AS (
    SELECT d.department_id, 0 AS depth
    FROM dim_department d ANTI JOIN dim_department p ON d.parent_id = p.department_id
    UNION ALL
    SELECT d.department_id, depth + 1
    FROM levels JOIN dim_department d ON d.parent_id = levels.department_id
),
sums AS (
    SELECT head AS department_id, count(DISTINCT member) AS n_departments,
           coalesce(sum(budget), 0) AS budget, coalesce(sum(actual), 0) AS actual
    FROM branch LEFT JOIN both_sides ON unit_id = member AND area = 'OpEx' AND year = 2025
    GROUP BY head
)
SELECT department_id, depth, n_departments, budget, actual,
       100 * (actual - budget) / nullif(budget, 0) AS variance_pct
FROM sums LEFT JOIN levels USING (department_id)
