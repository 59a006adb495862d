SELECT area, unit_id, year, month, unit, budget, actual FROM cells_of_all_years
