WITH lines AS (
    SELECT 'Revenue' AS area, region_id AS unit_id, year, month, posted_at, net_revenue AS amount
    FROM sales
    UNION ALL
    SELECT 'OpEx', department_id, year, month, posted_at, actual_amount FROM actual_opex
),
entries AS (
    SELECT area, unit_id, month AS own_month, 0 AS planned_amount, amount,
           coalesce(list_min([
               m FOR m IN range(month, 13)
               IF epoch_us(make_timestamp(2025 + m // 12, m % 12 + 1, 6, 0, 0, 0))
                  > epoch_us(posted_at)
           ]), 13)::INT AS booked_month
    FROM lines WHERE year = 2025
    UNION ALL
    SELECT area, unit_id, month, budget, 0, month FROM planned WHERE year = 2025
),
months AS (
    SELECT area, unit_id, booked_month AS month, sum(planned_amount) AS budget,
           sum(amount) AS actual, sum(if(own_month < booked_month, amount, 0)) AS carried_in
    FROM entries WHERE own_month BETWEEN 1 AND 13 GROUP BY ALL
)
SELECT *, sum(actual - budget) OVER (PARTITION BY area, unit_id ORDER BY month) AS ytd_variance,
       CASE
           WHEN budget = 0 THEN ''
           WHEN area = 'Revenue' THEN if(10 * abs(actual - budget) > abs(budget), 'FLAG', '')
           WHEN 20 * abs(actual - budget) <= abs(budget) THEN ''
           ELSE if((actual > budget) = (budget > 0), 'OVERSPEND', 'UNDERSPEND')
       END AS exception_flag
FROM months
