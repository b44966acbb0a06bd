"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting and requires one schema for all files. Deliveries have
per-file schemas and must be rejected when malformed, so lines are split with regular expressions.
All quantifiers are possessive, so matching is linear in the line length and does not recurse.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"

# Accepted numeric formats, anchored with \z because $ would allow a trailing newline.
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
WEEK_CODE_PATTERN = r"\A[0-9]{1,9}\z"
UNIT_COUNT_PATTERN = r"\A-?[0-9]{1,9}\z"


def split_line(line_col: str) -> Column:
    """Split a CSV line into unquoted, untrimmed fields.

    Empty fields become null. The whole result is null if the quoting is malformed.
    """
    text = col(line_col)
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    fields = when(~text.contains('"'), split(text, ",")).when(
        text.rlike(VALID_LINE_PATTERN), transform(quoted_fields, _unquote)
    )
    return transform(fields, lambda field: when(field != "", field))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
