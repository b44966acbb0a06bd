"""Structured Streaming jobs for the sales report and price edit feeds."""
