"""Sales calendar that maps each day column to its week, date and event."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, date_add, expr, lit

from tillroll.functions.literals import array_literal, create_lookup_df
from tillroll.operators.reshape import day_label

DAYS_PER_WEEK = 7
MAX_CALENDAR_ROWS = 30_000

# Calendar attributes that sales can be grouped by, mapped to their Spark types.
LABEL_TYPES = {
    "week": "int",
    "week_no": "int",
    "month_start": "date",
    "month_no": "int",
    "sales_year": "int",
    "weekday_no": "int",
}


class CalendarDay(NamedTuple):
    """A calendar row. The date and event are None if the calendar only maps days to weeks."""

    week: int | None = None
    week_no: int | None = None
    cal_date: date | None = None
    event_name: str | None = None

    @property
    def month_start(self) -> date:
        return self.cal_date.replace(day=1)

    @property
    def month_no(self) -> int:
        return self.cal_date.month

    @property
    def sales_year(self) -> int:
        return self.cal_date.year

    @property
    def weekday_no(self) -> int:
        """ISO weekday, from 1 (Monday) to 7 (Sunday)."""
        return self.cal_date.isoweekday()


class SalesCalendar:
    """Calendar collected to the driver so jobs can choose which day columns to read and aggregate.

    It has one row per day regardless of the size of the chain. The row limit is enforced here,
    which also makes the derived DataFrames safe to broadcast. ``df`` requires the columns ``d`` and
    ``wm_yr_wk``; ``cal_date`` and ``event_name`` are optional.
    """

    def __init__(self, df: DataFrame):
        column_names = {name.lower() for name in df.columns}
        optional_exprs = [
            name if name in column_names else "null"
            for name in ("cal_date", "event_name")
        ]
        rows = df.selectExpr("d", "wm_yr_wk", *optional_exprs).take(
            MAX_CALENDAR_ROWS + 1
        )
        if len(rows) > MAX_CALENDAR_ROWS:
            raise ValueError(f"The calendar has more than {MAX_CALENDAR_ROWS} rows")
        self._frame = df
        self.weeks: list[int] = sorted({row[1] for row in rows} - {None})
        self._week_nos = {week: week_no for week_no, week in enumerate(self.weeks)}
        self._entries = defaultdict(list)
        for label, week, *optional_values in rows:
            self._entries[label].append(
                CalendarDay(week, self._week_nos.get(week), *optional_values)
            )

    def entries(self, day_no: int) -> list[CalendarDay]:
        """Look up a day with left join semantics: all matching rows, or a single all-null row."""
        return self._entries.get(day_label(day_no), [CalendarDay()])

    def day(self, day_no: int) -> CalendarDay:
        """Return the row for a day. Raises if the day is missing, duplicated or has a null week."""
        label = day_label(day_no)
        matches = self._entries.get(label, [])
        if not matches:
            raise ValueError(f"Day {label} is missing from the calendar")
        if len(matches) > 1:
            raise ValueError(
                f"Day {label} is listed {len(matches)} times in the calendar"
            )
        if matches[0].week is None:
            raise ValueError(f"Day {label} has no week in the calendar")
        return matches[0]

    @property
    def n_days(self) -> int:
        return len(self._entries)

    def whole_week_days(self, days: Iterable[int]) -> list[int]:
        """Filter ``days`` to those that form complete seven-day calendar weeks."""
        days_by_week = defaultdict(list)
        for day_no in days:
            days_by_week[self.day(day_no).week].append(day_no)
        return [
            day
            for week in days_by_week.values()
            if len(week) == DAYS_PER_WEEK
            for day in week
        ]

    def day_weeks(self) -> DataFrame:
        """Return a broadcast ``week, day`` lookup table with the day label as its join key."""
        return broadcast(self._frame.selectExpr("wm_yr_wk as week", "d as day"))

    def week_numbers(self) -> DataFrame:
        """Return a ``week, week_no`` lookup table.

        Unlike week codes, week numbers are consecutive across year boundaries.
        """
        rows = [
            {"week": week, "week_no": week_no}
            for week, week_no in self._week_nos.items()
        ]
        return create_lookup_df(self._frame.sparkSession, rows, "week int, week_no int")

    def week_code(self, week_no_expr: str) -> Column:
        """Look up the week code for a week number given as a SQL expression."""
        return array_literal(self.weeks, "int")[expr(week_no_expr)]

    def labels(self, name: str, days: Iterable[int]) -> Column:
        """Return an array literal with the given ``LABEL_TYPES`` attribute for each day."""
        return array_literal(
            [getattr(self.day(day_no), name) for day_no in days], LABEL_TYPES[name]
        )

    def date_of(self, day_no_col: str) -> Column:
        """Convert a column of day numbers to dates, assuming consecutive dates from day 1."""
        return date_add(lit(self.day(1).cal_date), col(day_no_col) - 1)
