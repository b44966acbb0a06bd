"""Readers and writers for datasets, the calendar, CSV directories and mutable tables."""
