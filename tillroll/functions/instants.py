"""Bucket timestamps into UTC periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_epoch_period(ts_col: str, micros: int) -> Column:
    """Return the number of ``micros``-long periods since the Unix epoch, rounded down."""
    return expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {micros})) div {micros}"
    )


def to_epoch_day(ts_col: str) -> Column:
    """Return the timestamp's UTC date as days since the Unix epoch."""
    return to_epoch_period(ts_col, MICROS_PER_DAY).cast("int")


def truncate_to_utc_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(to_epoch_period(ts_col, MICROS_PER_HOUR) * MICROS_PER_HOUR)
