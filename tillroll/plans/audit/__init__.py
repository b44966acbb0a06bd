"""Data quality checks that find where the inputs violate the reports' assumptions."""
