WITH months AS (
    SELECT * FROM cells WHERE month BETWEEN 1 AND 12
),
verdicts AS (
    SELECT area, unit_id, cell.month, rule,
           CASE WHEN sum(other.budget_cents) <> 0 AND 100 * abs(sum(other.gap_cents))
                     > coalesce(band, cell.tolerance) * abs(sum(other.budget_cents))
           THEN sign(sum(other.gap_cents)) END AS direction
    FROM months AS cell JOIN months AS other USING (area, unit_id),
         (VALUES ('monthly', 0, 0, NULL), ('wide', 0, 0, 25), ('rolling', 2, 0, NULL),
                 ('ytd', 11, 0, NULL), ('outcome', 11, 11, NULL)) AS rules(rule, back, ahead, band)
    WHERE other.month BETWEEN cell.month - back AND cell.month + ahead
    GROUP BY area, unit_id, cell.month, rule, band, cell.tolerance
)
SELECT area, alert.rule, month, count(*) AS n_cells, count(alert.direction) AS n_alerts,
       count(*) FILTER (alert.direction = outcome.direction) AS n_confirmed,
       count(outcome.direction) FILTER (alert.direction IS NULL) AS n_missed
FROM verdicts AS alert JOIN verdicts AS outcome USING (area, unit_id, month)
WHERE alert.rule <> 'outcome' AND outcome.rule = 'outcome'
GROUP BY ALL
