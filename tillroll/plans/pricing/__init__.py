"""Price histories, price comparisons, and how sales respond to prices."""
