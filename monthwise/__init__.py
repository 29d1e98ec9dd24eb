"""Clean, version, validate and aggregate monthly KPI submissions with PySpark."""
