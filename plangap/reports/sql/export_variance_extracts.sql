SELECT area, grain, unit, cost_center, month, budget, actual FROM extracts
