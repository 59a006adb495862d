-- The job also numbers its rows with a budget_id, whose values are not fixed.
SELECT department_id, year, month, budgeted_amount FROM derived_opex_plan
