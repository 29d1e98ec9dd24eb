"""Data profiling for raw extracts. Profiles only report findings; they never clean data or block a run."""
