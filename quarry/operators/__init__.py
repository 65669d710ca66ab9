"""Reusable DataFrame operators that Spark does not offer as one call."""
