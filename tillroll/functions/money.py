"""Monetary arithmetic that is independent of summation order.

Amounts are summed as cents stored in doubles. Whole cents add exactly up to 2**53, so equal
revenues compare equal regardless of partitioning, with plain floating-point performance.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint


def to_cents(price_col: str) -> Column:
    """Convert a price to cents, removing floating-point error but keeping fractional cents."""
    return rint(col(price_col) * 1e6) / 1e4


def to_amount(cents: Column | str) -> Column:
    """Round to whole cents and convert to a currency amount. Adding 0.0 turns -0.0 into 0.0."""
    return rint(cents) / 100 + 0.0
