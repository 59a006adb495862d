SELECT line_id, budget_id IS NOT NULL AS is_valid, budget_id, department_id, year, month,
       budgeted_amount
FROM upload_fields LEFT JOIN valid_uploads USING (line_id)
