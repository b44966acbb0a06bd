"""Estimates computed from summaries and samples instead of the full sales data."""
