WITH days AS (
    SELECT department_id AS unit_id, month, make_timestamp(epoch_us(posted_at))::DATE AS posted_on,
           sum(actual_amount) AS amount
    FROM actual_opex WHERE year = 2025 GROUP BY ALL
),
states AS (
    SELECT *, sum(amount) OVER (PARTITION BY unit_id, month ORDER BY posted_on) AS spend,
           if(spend > 1.05 * budget, 'raised', 'cleared') AS event
    FROM days JOIN cells USING (unit_id, month) WHERE area = 'OpEx' AND budget > 0
)
SELECT unit_id AS department_id, month, posted_on, event, budget, spend FROM states
QUALIFY event <> lag(event, 1, 'cleared') OVER (PARTITION BY unit_id, month ORDER BY posted_on)
