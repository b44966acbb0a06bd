"""Column expressions over numeric arrays, such as daily units. Positions are 1-based."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    get,
    lit,
    reverse,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

ColumnOrName = Column | str

# For values below this limit, the sum of squares over any calendar fits in a bigint.
SMALL_UNITS = 2**24


def total(
    values: ColumnOrName, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Sum an integer array as a bigint, returning null if any element is null."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x, finish)


def sum_slice(
    values: ColumnOrName, start: ColumnOrName | int, size: ColumnOrName | int
) -> Column:
    """Return the ``total`` of ``size`` elements starting at position ``start``."""
    return total(F.slice(values, start, size))


def sum_doubles(values: ColumnOrName) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def mean(values: ColumnOrName) -> Column:
    """Return the mean, or null for an empty array."""
    return try_divide(sum_doubles(values), F.size(values))


def to_exact_decimal(value: Column) -> Column:
    """Cast an integer to decimal so that products of 64-bit values don't overflow."""
    return value.cast("decimal(38, 0)")


def scaled_variance(units: ColumnOrName) -> Column:
    """Return the population variance times the squared array size, which is an exact integer."""
    bigint_sum = aggregate(units, lit(0).cast("bigint"), lambda acc, x: acc + x * x)
    decimal_sum = aggregate(
        units, to_exact_decimal(lit(0)), lambda acc, x: acc + to_exact_decimal(x) * x
    )
    sum_squares = when(
        array_max(units) < SMALL_UNITS, to_exact_decimal(bigint_sum)
    ).otherwise(decimal_sum)
    return F.size(units) * sum_squares - total(
        units, lambda acc: to_exact_decimal(acc) * acc
    )


def standardise(units: ColumnOrName) -> Column:
    """Mean-centre an array and scale it to unit L2 norm. The array must not be constant."""
    norm = sqrt(scaled_variance(units).cast("double") / F.size(units))
    moments = array(struct(mean(units).alias("centre"), norm.alias("scale")))
    # The outer lambda binds the moments, which would otherwise be computed for every element.
    return transform(
        moments, lambda m: transform(units, lambda x: (x - m.centre) / m.scale)
    )[0]


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return sum_doubles(zip_with(left, right, lambda a, b: a.cast("double") * b))


def l2_norm(values: ColumnOrName) -> Column:
    return sqrt(dot(values, values))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return sum_doubles(zip_with(left, right, lambda a, b: (a - b) ** 2))


def nonzero_units(units: ColumnOrName) -> Column:
    """Return the nonzero elements, preserving their order."""
    return array_remove(units, 0)


def selling_days(units: ColumnOrName, min_units: int = 1) -> Column:
    """Return the positions of elements that are at least ``min_units``, in ascending order."""
    positions = transform(
        units, lambda qty, i: when(qty >= min_units, i + 1).otherwise(0)
    )
    return array_remove(positions, 0)


def first_selling_day(units: ColumnOrName) -> Column:
    """Return the position of the first nonzero element, or null if there is none."""
    return array_position(units, get(nonzero_units(units), 0)).cast("int")


def last_selling_day(units: ColumnOrName) -> Column:
    """Return the position of the last nonzero element, or null if there is none."""
    return F.size(units) + 1 - first_selling_day(reverse(units))


def find_gaps(days: ColumnOrName, min_days: Column | int) -> Column:
    """Return ``first_day, last_day, n_days`` for each gap of at least ``min_days`` in ``days``."""

    def index_before_gap(day_no: Column, i: Column) -> Column:
        return when(get(days, i + 1) - day_no > min_days, i).otherwise(-1)

    def build_gap(i: Column) -> Column:
        first = get(days, i) + 1
        last = get(days, i + 1) - 1
        n_days = last - first + 1
        return struct(
            first.alias("first_day"), last.alias("last_day"), n_days.alias("n_days")
        )

    return transform(array_remove(transform(days, index_before_gap), -1), build_gap)
