WITH errors AS (
    SELECT department_id, scenario, count(*)::INT AS n_months,
           sum(abs(actual - cells.budget)) AS plan_error,
           sum(abs(actual - scenario_amount)) AS error
    FROM scenario_plans JOIN cells
        ON area = 'OpEx' AND unit_id = department_id AND cells.month = scenario_plans.month
    GROUP BY department_id, scenario
)
SELECT department_id, n_months, if(error < plan_error, scenario, NULL) AS scenario, plan_error,
       least(error, plan_error) AS remaining_error,
       100 * (plan_error - remaining_error) / nullif(plan_error, 0) AS explained_pct
FROM errors
QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY error, errors.scenario) = 1
