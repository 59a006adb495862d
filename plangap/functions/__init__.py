"""Column expressions for money, variances, calendar periods and colour scales.

Arguments are column names or Spark SQL expressions, e.g. `percent_of("actual - budget", "budget")`.
All functions use built-in Spark expressions rather than UDFs.
"""
