"""Statistical models of plans and actuals. All are deterministic, so results are reproducible."""
