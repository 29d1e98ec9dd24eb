"""Models for prioritizing manual follow-up. They never modify reported values."""
