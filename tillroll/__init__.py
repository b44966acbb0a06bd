"""Retail sales analytics on Spark, for wide tables with one unit sales column per day."""

__version__ = "0.1.0"
