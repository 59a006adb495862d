WITH running AS (
    SELECT *, department_id AS unit_id,
           sum(actual_amount) OVER (PARTITION BY department_id, year, month
               ORDER BY posted_at, actual_id)
               AS spend_at_crossing
    FROM actual_opex
)
SELECT department_id, year, month, budget, actual_id, posted_at, spend_at_crossing,
       actual AS final_actual
FROM running JOIN both_sides USING (unit_id, year, month)
WHERE area = 'OpEx' AND budget > 0 AND spend_at_crossing > 1.05 * budget
QUALIFY row_number() OVER (PARTITION BY department_id, year, month
    ORDER BY posted_at, actual_id) = 1
