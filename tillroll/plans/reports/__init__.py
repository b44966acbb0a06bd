"""The top-stores and top-items reports and their upstream transformations."""
