-- Heat is n / d. Each colour is a weighted mean of the three stops, rounded half up.
WITH fractions AS (
    SELECT *, if(area = 'Revenue', 50, 30) * abs(nullif(budget_cents, 0)) AS d,
           greatest(-d, least(d, 100 * polarity * gap_cents * sign(budget_cents))) AS n,
           greatest(-n, 0) AS bad, d - abs(n) AS neutral, greatest(n, 0) AS good
    FROM cells
)
SELECT area, unit_id, month, n / d AS heat,
       ((2 * (248 * bad + 255 * neutral + 99 * good) + d) // (2 * d))::INT AS red,
       ((2 * (105 * bad + 235 * neutral + 190 * good) + d) // (2 * d))::INT AS green,
       ((2 * (107 * bad + 132 * neutral + 123 * good) + d) // (2 * d))::INT AS blue
FROM fractions
