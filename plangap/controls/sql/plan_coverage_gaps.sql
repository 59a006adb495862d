SELECT area, unit_id, month, if(n_lines IS NULL, 'no_actual', 'no_plan') AS gap,
       coalesce(n_lines, n_plan_rows) AS n_rows, coalesce(actual, budget) AS amount,
       unit IS NOT NULL AS is_known_unit
FROM both_sides LEFT JOIN units USING (area, unit_id)
WHERE year = 2025 AND (n_lines IS NULL OR n_plan_rows IS NULL)
