WITH late AS (
    SELECT department_id AS unit_id, month, count(*) AS n_late, sum(actual_amount) AS late_amount
    FROM actual_opex
    WHERE year = 2025 AND month BETWEEN 1 AND 12
      AND epoch_us(posted_at) >= epoch_us(TRY(make_date(year, month, 6)) + INTERVAL 1 MONTH)
    GROUP BY ALL
),
restated AS (
    SELECT *, actual - late_amount AS actual_at_close,
           (10000 * (actual_at_close - budget)) / nullif(budget_cents, 0) AS old_pct
    FROM cells JOIN late USING (unit_id, month) WHERE area = 'OpEx'
)
SELECT unit_id AS department_id, month, budget, actual_at_close, actual, n_late,
       if(abs(old_pct) > 5, if(old_pct > 0, 'OVERSPEND', 'UNDERSPEND'), '') AS flag_at_close,
       if(abs(pct) > 5, if(pct > 0, 'OVERSPEND', 'UNDERSPEND'), '') AS flag_now
FROM restated
