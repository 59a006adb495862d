WITH sent AS (
    SELECT * FROM valid_uploads
    QUALIFY row_number() OVER (PARTITION BY budget_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT budget_id, coalesce(s.department_id, b.department_id) AS department_id,
       coalesce(s.year, b.year) AS year, coalesce(s.month, b.month) AS month,
       coalesce(s.budgeted_amount, b.budgeted_amount) AS budgeted_amount,
       b.budgeted_amount AS previous_amount,
       CASE
           WHEN b.year IS NULL THEN 'inserted'
           WHEN s.department_id <> b.department_id OR s.year <> b.year OR s.month <> b.month
               OR s.budgeted_amount <> b.budgeted_amount THEN 'updated'
           ELSE 'kept'
       END AS origin
FROM budget_opex b FULL JOIN sent s USING (budget_id)
