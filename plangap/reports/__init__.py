"""Finance reporting: the six variance reports, dashboard metrics and BI exports."""
