-- The job also numbers its rows with a budget_id, whose values are not fixed.
SELECT region_id, year, month, budgeted_revenue FROM derived_revenue_plan
