"""Data quality checks that block a run or raise warnings, and audits of manually maintained corrections."""
