"""Column expressions for spans within a document. Span ends are exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    flatten,
    get,
    ifnull,
    length,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(starts_col: str, ends_col: str) -> Column:
    """Merge overlapping or adjacent spans into an ``array<struct<start, end>>``.

    The start and end arrays must each be sorted independently. A gap then occurs exactly where a
    start is greater than the previous end.
    """
    merged_starts = F.filter(
        starts_col, lambda start, i: (i == 0) | (start > get(ends_col, i - 1))
    )
    merged_ends = F.filter(
        ends_col, lambda end, i: ifnull(get(starts_col, i + 1) > end, lit(True))
    )
    return zip_with(merged_starts, merged_ends, span)


def extract_span_bytes(data: Column | str, spans: Column) -> Column:
    """Return an array containing the bytes of each span of a binary column."""

    def slice_spans(content: Column) -> Column:
        return transform(
            spans, lambda s: substring(content, s.start + 1, s.end - s.start)
        )

    # Bind the bytes in the outer lambda to avoid copying them for every span.
    return flatten(transform(array(data), slice_spans))


def remove_spans(data: Column | str, spans_col: str) -> Column:
    """Remove sorted, non-overlapping byte spans from a binary column."""
    starts = array_prepend(col(spans_col).end, 0)
    ends = array_append(col(spans_col).start, length(data))
    return concat_bytes(extract_span_bytes(data, zip_with(starts, ends, span)))


def concat_bytes(parts: Column) -> Column:
    # array_join only accepts strings. The casts reinterpret the bytes without decoding them.
    return array_join(parts.cast("array<string>"), "").cast("binary")


def total_length(spans: Column | str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s.end - s.start
    )
