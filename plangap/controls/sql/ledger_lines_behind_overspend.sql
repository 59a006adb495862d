SELECT department_id, c.month,
       row_number() OVER (PARTITION BY department_id, c.month
           ORDER BY actual_amount DESC, actual_id)::INT
           AS position,
       actual_id, actual_amount, memo, actual - budget AS overspend
FROM cells c JOIN actual_opex l ON department_id = unit_id AND l.year = c.year AND l.month = c.month
WHERE area = 'OpEx' AND budget > 0 AND actual > 1.05 * budget
QUALIFY position <= 3
