"""Daily unit sales patterns: moving averages, weekday seasonality and event uplift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from tillroll.functions import arrays
from tillroll.functions.literals import array_literal
from tillroll.operators.periods import group_days, partial_period_sales
from tillroll.operators.reshape import all_days
from tillroll.operators.series import sum_by_day
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

COMPARISON_OFFSETS = (-14, -7, 7, 14)


def trailing_means(
    units: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute daily net units per store with a moving average ``mean_<n>``, null before day n."""

    def moving_average(window_size: int) -> Column:
        window = (
            Window.partitionBy("store_id")
            .orderBy("day_no")
            .rowsBetween(1 - window_size, 0)
        )
        return when(
            col("day_no") >= window_size, F.sum("units").over(window) / window_size
        )

    return (
        sum_by_day(units, all_days(units), ["store_id"], net=True)
        .selectExpr("store_id", "posexplode_outer(units) as (position, net_units)")
        .selectExpr(
            "store_id", "position + 1 as day_no", "coalesce(net_units, 0) as units"
        )
        .withColumns({f"mean_{size}": moving_average(size) for size in window_sizes})
    )


def weekday_indexes(units: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Compute units and a seasonality index per store, category and weekday.

    The index is the weekday's mean divided by the overall daily mean.
    """
    days = all_days(units)
    group_cols = ("store_id", "cat_id")
    weekday_structs = [
        struct(
            lit(weekday_no).alias("weekday_no"),
            lit(len(positions)).alias("n_days"),
            expr(f"sum(if(weekday_no = {weekday_no}, units, 0))").alias("units"),
        )
        for (weekday_no,), positions in group_days(
            calendar, days, ["weekday_no"]
        ).items()
    ]
    return (
        partial_period_sales(units, calendar, days, ["weekday_no"], group_cols)
        .groupBy(*group_cols)
        .agg(
            array(weekday_structs).alias("weekdays"),
            (F.sum("units") / len(days)).alias("daily_mean"),
        )
        .select(*group_cols, "daily_mean", inline_outer("weekdays"))
        .selectExpr(
            *group_cols,
            "weekday_no",
            "units",
            "units / n_days / daily_mean as weekday_index",
        )
    )


def event_effects(units: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Compute unit sales uplift per event and category against a same-weekday baseline.

    The baseline is the mean of the non-event days one and two weeks before and after the event.
    No other days are read.
    """

    def with_sales_and_baseline(event: Column) -> Column:
        daily_units = transform(event.places, lambda index: get("units", index))
        baseline = arrays.mean(F.slice(daily_units, 2, len(COMPARISON_OFFSETS)))
        return event.withField("sold", daily_units[0]).withField("baseline", baseline)

    events = _event_days(calendar, all_days(units))
    days = sorted({day_no for _, day_nos in events for day_no in day_nos}) or [1]
    index_by_day = {day_no: index for index, day_no in enumerate(days)}
    events_array = array_literal(
        [
            {"event_name": name, "places": [*map(index_by_day.get, day_nos)]}
            for name, day_nos in events
        ],
        "struct<event_name string, places array<int>>",
    )
    return (
        sum_by_day(units, days, ["cat_id"])
        .select("cat_id", inline(transform(events_array, with_sales_and_baseline)))
        .groupBy("event_name", "cat_id")
        .agg(
            count("*").cast("int").alias("n_days"),
            F.sum("sold").alias("event_units"),
            F.sum("baseline").alias("baseline_units"),
        )
        .withColumn("uplift", try_divide("event_units", "baseline_units"))
    )


def _event_days(calendar: SalesCalendar, days: range) -> list[tuple[str, list[int]]]:
    """Return ``(name, [event_day, *baseline_days])`` for each event that has baseline days."""
    event_names = {day_no: calendar.day(day_no).event_name for day_no in days}
    non_event_days = {day_no for day_no, name in event_names.items() if name is None}
    return [
        (name, [day_no, *baseline_days])
        for day_no, name in event_names.items()
        if name is not None
        and (
            baseline_days := [
                day_no + offset
                for offset in COMPARISON_OFFSETS
                if day_no + offset in non_event_days
            ]
        )
    ]


def moving_average_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units per store with 7-day and 28-day moving averages."""
    return trailing_means(RetailTables(spark, data_dir).units)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekday sales profile for each store and category."""
    tables = RetailTables(spark, data_dir)
    return weekday_indexes(tables.units, tables.calendar)


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales uplift for each calendar event and category."""
    tables = RetailTables(spark, data_dir)
    return event_effects(tables.units, tables.calendar)
