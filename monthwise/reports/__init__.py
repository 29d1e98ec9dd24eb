"""Reports built on the models for KPI analysis, submission follow-up and review."""
