SELECT scenario, department_id, month, budget, scenario_amount, is_covered FROM scenario_plans
