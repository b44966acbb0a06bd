"""Unit sales forecasts and their evaluation on holdout periods."""
