"""Demand analysis: time series patterns, and store and item similarity."""
