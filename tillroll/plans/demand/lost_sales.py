"""Distinguish stock-outs from low demand and estimate the resulting lost sales."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tillroll.functions import arrays
from tillroll.functions.literals import array_literal
from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY
from tillroll.operators.joins import join_skewed, hint_sort_merge
from tillroll.operators.reshape import all_days
from tillroll.operators.series import daily_series, sum_by_day
from tillroll.operators.weekly_prices import price_histories
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

NEARBY_DAYS = 56


def stock_outs(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    max_chance: float = 1e-3,
) -> DataFrame:
    """Return one row per sales gap that low demand can't explain, with its estimated lost sales.

    A gap is a run of zero-sales days between two sales. It is compared with the eight weeks on
    either side:

    * ``unlisted_days`` counts the days in weeks without a price, if the store-item pair has any
      prices. The item wasn't listed on those days, so they are not evidence of a stock-out.
    * ``trading_days`` counts the remaining days, weighted by the sales of the store's other items.
      This discounts days on which the whole store was closed or had low traffic.
    * ``chance`` is the probability of that many zero-sales days, given the number of selling days
      on the side with fewer of them. This requires demand both before and after the gap. It uses
      the beta-geometric predictive distribution, which flags few gaps when evidence is sparse.
    * ``lost_units`` is the nearby daily sales rate times the trading days. ``lost_revenue`` values
      them at the latest price as of the start of the gap, falling back to the earliest price. It
      is null if there are no prices.
    """
    days = all_days(units)
    store_totals = sum_by_day(units, days, ["store_id"]).toDF("store_id", "store_units")
    histories = hint_sort_merge(price_histories(prices, calendar))
    series = _with_candidate_gaps(daily_series(units), days, max_chance)
    gap_metrics = _extract_gap_metrics(
        series.join(histories, list(STORE_ITEM_KEY), "left"), calendar, days
    )

    listed_days = col("n_days") - col("unlisted_days")
    probability = _gap_probability(
        least(listed_days, "trading_days"), col("n_selling"), days
    )
    return (
        join_skewed(gap_metrics, store_totals, ["store_id"])
        .select("*", inline_outer("gaps"))
        .withColumns(_nearby_sales())
        .withColumn("trading_days", listed_days * _traffic_ratio())
        .withColumn("chance", probability)
        .filter(col("chance") <= max_chance)
        .withColumn("lost_units", expr("trading_days * nearby_units / n_nearby"))
        .select(
            *STORE_ITEM_KEY,
            *(
                "first_day",
                "last_day",
                "n_days",
                "unlisted_days",
                "trading_days",
                "chance",
            ),
            "lost_units",
            F.round(col("lost_units") * col("price"), 2).alias("lost_revenue"),
        )
    )


def _with_candidate_gaps(
    series: DataFrame, days: range, max_chance: float
) -> DataFrame:
    """Add ``gaps``, the gaps between sales whose full-length probability is at most ``max_chance``.

    Filtering early is safe because discounting days can only increase a gap's probability.
    ``n_selling`` is the smaller of the selling-day counts in the windows before and after a gap.
    """

    def with_window_stats(gap: Column) -> Column:
        start = greatest(lit(1), gap.first_day - NEARBY_DAYS)
        before = F.slice("units", start, gap.first_day - start)
        after = F.slice("units", gap.last_day + 1, NEARBY_DAYS)
        n_selling = least(
            *[size(arrays.nonzero_units(window)) for window in (before, after)]
        )
        return gap.withField("nearby_start", start).withField("n_selling", n_selling)

    def min_probability(n_days: int) -> float:
        """Return the lower bound on a gap's probability, reached if every nearby day had a sale."""
        return (NEARBY_DAYS + 1) / math.comb(NEARBY_DAYS + 1 + n_days, n_days + 1)

    min_gap_days = 1 + sum(min_probability(n_days) > max_chance for n_days in days)
    gaps = transform(arrays.find_gaps("days", min_gap_days), with_window_stats)
    candidates = F.filter(
        gaps,
        lambda gap: _gap_probability(gap.n_days, gap.n_selling, days) <= max_chance,
    )
    return series.withColumn("days", arrays.selling_days("units")).withColumn(
        "gaps", candidates
    )


def _extract_gap_metrics(
    priced_series: DataFrame, calendar: SalesCalendar, days: range
) -> DataFrame:
    """Select the key columns and ``gaps``, adding unit and price metrics to each gap.

    Dropping the units and prices arrays here avoids shuffling and sorting them again by store.
    """

    def with_metrics(gap: Column) -> Column:
        week_nos = F.slice(calendar.labels("week_no", days), gap.first_day, gap.n_days)
        unpriced = F.filter(week_nos, lambda n: isnull(get("prices", n)))
        n_unlisted = when(isnull("prices"), 0).otherwise(size(unpriced))
        prices_to_date = array_compact(F.slice("prices", 1, week_nos[0] + 1))
        price = coalesce(
            try_element_at(prices_to_date, lit(-1)), array_compact("prices")[0]
        )
        span = least(gap.last_day + NEARBY_DAYS, size("units")) - gap.nearby_start + 1
        return (
            gap.withField("unlisted_days", n_unlisted)
            .withField("price", price)
            .withField("span", span)
            .withField(
                "nearby_units", arrays.sum_slice("units", gap.nearby_start, span)
            )
        )

    return priced_series.select(
        *STORE_ITEM_KEY, transform("gaps", with_metrics).alias("gaps")
    )


def _nearby_sales() -> dict[str, Column]:
    return {
        "n_nearby": col("span") - col("n_days"),
        "store_around": arrays.sum_slice("store_units", "nearby_start", "span"),
        "store_during": arrays.sum_slice("store_units", "first_day", "n_days"),
    }


def _traffic_ratio() -> Column:
    """Return the ratio of other items' daily sales during the gap to their daily sales around it.

    Add-one smoothing on both rates ensures that a store with no other sales counts as open.
    """
    other_units_nearby = "(store_around - store_during - nearby_units)"
    return expr(f"(store_during / n_days + 1) / ({other_units_nearby} / n_nearby + 1)")


def _gap_probability(n_days: Column, n_selling: Column, days: range) -> Column:
    """Return the beta-geometric probability of ``n_days`` consecutive zero-sales days.

    The probability of each additional zero-sales day is the share of such days observed so far.
    Days outside the table's date range count as zero-sales days.
    """
    log_factorial = array_literal(
        [math.lgamma(n + 1) for n in range(len(days) + NEARBY_DAYS + 2)], "double"
    )
    rounded_days = (n_days + 0.5).cast("int")
    log_numerator, log_denominator = (
        log_factorial[count + rounded_days] - log_factorial[count]
        for count in (NEARBY_DAYS + 1 - n_selling, lit(NEARBY_DAYS + 1))
    )
    return exp(log_numerator - log_denominator)


def compare_with_shelf_checks(
    stock_out_periods: DataFrame, checks: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Evaluate each store's ``stock_outs`` against random shelf checks by staff.

    ``confirmed_share`` (precision) is the share of checks during a stock-out that found the shelf
    empty. ``caught_share`` (recall) is the share of empty-shelf checks that fell within a stock-out.
    Checks are deduplicated, and those with an unknown id, day or state are dropped. The checks
    contain human error, so neither metric can be expected to reach 1.
    """
    valid_checks = checks.filter(
        f"{STORE_ITEM_NOT_NULL} and shelf_state in ('stocked', 'empty')"
    ).distinct()
    dated_checks = valid_checks.withColumnRenamed("d", "day").join(
        calendar.day_weeks(), "day", "left_semi"
    )
    flagged_days = stock_out_periods.selectExpr(
        *STORE_ITEM_KEY, "explode(sequence(first_day, last_day)) as day_no"
    )
    is_empty = col("shelf_state") == "empty"
    is_flagged = isnotnull("day_no")
    return (
        dated_checks.join(
            flagged_days.withColumn("day", expr("concat('d_', day_no)")),
            [*STORE_ITEM_KEY, "day"],
            "left",
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("n_checks"),
            count_if(is_empty).alias("n_empty"),
            count_if(is_flagged).alias("n_in_spell"),
            count_if(is_empty & is_flagged).alias("n_confirmed"),
        )
        .withColumn("confirmed_share", try_divide("n_confirmed", "n_in_spell"))
        .withColumn("caught_share", try_divide("n_confirmed", "n_empty"))
    )


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely stock-out periods with their estimated lost units and revenue."""
    tables = RetailTables(spark, data_dir)
    return stock_outs(tables.units, tables.calendar, tables.prices)


def stock_out_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each store's detected stock-outs agree with its shelf checks."""
    tables = RetailTables(spark, data_dir)
    stock_out_periods = stock_outs(tables.units, tables.calendar, tables.prices)
    return compare_with_shelf_checks(
        stock_out_periods, tables.read("shelf_checks"), tables.calendar
    )
