WITH parts AS (
    SELECT unit_id, month >= 10 AS is_late, sum(budget) AS b, sum(actual) AS a
    FROM cells WHERE area = 'OpEx' GROUP BY ALL HAVING sum(budget) > 0
)
SELECT unit_id AS department_id, 100 * (e.a - e.b) / e.b AS earlier_pct,
       100 * (l.a - l.b) / l.b AS year_end_pct, l.a - l.b AS year_end_overspend
FROM parts e JOIN parts l USING (unit_id)
WHERE l.is_late AND NOT e.is_late AND e.a <= 1.05 * e.b AND l.a > 1.10 * l.b
