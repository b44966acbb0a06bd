"""Estimate the share of a price cut's incremental sales cannibalised from the same department.

An item's baseline is its mean sales over the previous four weeks, scaled by that week's performance
of stable-price items in the store's other departments. Relative to the baseline, discounted items
have a ``gain`` and the department's stable-price items a ``loss``. High demand raises the gain and
lowers the loss, which confounds a direct comparison. Instead, both are regressed on ``pull``, the
discount depth times prior mean units, which is fixed before the week begins. The ratio of the two
slopes is the instrumental-variable estimate of the share.

Per-store estimates are noisy, so each is shrunk towards the department's pooled share across all
stores, with more shrinkage for less precise estimates. Between-store variance is estimated from the
data, as in a random-effects meta-analysis (DerSimonian and Laird, 1986).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators import blocks
from tillroll.operators.joins import join_skewed, hint_sort_merge
from tillroll.plans.pricing.response import (
    PRIOR_WEEKS,
    with_prior_week_stats,
    prices_and_units,
)
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import RetailTables

DEPARTMENT_KEYS = ("store_id", "dept_id")
# Additive smoothing that shrinks the traffic ratio towards 1 when sales volume is low.
TRAFFIC_SMOOTHING_UNITS = 20

# Aggregates over all weeks of a store and department. They are additive across stores.
MOMENTS = {
    "n_cuts": "sum(n_cuts)",
    "extra_units": "sum(extra_units)",
    "pull_gain": "regr_sxy(gain, pull)",
    "pull_loss": "regr_sxy(loss, pull)",
    "gain_noise": "regr_sxx(gain, pull) * var_pop(gain)",
    "loss_noise": "regr_sxx(gain, pull) * var_pop(loss)",
    "joint_noise": "regr_sxx(gain, pull) * covar_pop(gain, loss)",
}


def cannibalised_shares(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Compute ``shares_by_department`` for in-store sales."""
    departments = (
        units.groupBy(*STORE_ITEM_KEY).agg(F.min("dept_id").alias("dept_id")).dropna()
    )
    priced_sales = prices_and_units(units, calendar, prices)
    histories = blocks.concat_blocks(priced_sales, STORE_ITEM_KEY, len(calendar.weeks))
    return shares_by_department(
        histories.join(hint_sort_merge(departments), list(STORE_ITEM_KEY)), calendar
    )


def web_shop_histories(online_sales: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Build arrays of weekly ``prices`` and ``units`` from online sales.

    Rows with a null, a non-positive price or negative units are treated as missing weeks.
    Duplicate rows for a week are aggregated to the maximum price and mean units.
    """
    key_cols = [*STORE_ITEM_KEY, "dept_id"]
    valid_sales = online_sales.dropna(subset=key_cols).filter(
        "sell_price > 0 and unit_sales >= 0"
    )
    indexed_sales = valid_sales.withColumnRenamed("wm_yr_wk", "week").join(
        calendar.week_numbers(), "week"
    )
    packed = blocks.pack_blocks(
        indexed_sales,
        key_cols,
        "week_no",
        prices="max(sell_price)",
        units="avg(unit_sales)",
    )
    return blocks.concat_blocks(packed, key_cols, len(calendar.weeks))


def shares_by_department(histories: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Estimate the cannibalised share of price cuts' incremental units per store and department.

    A row with a null ``store_id`` pools a department over all stores. The share is not clipped: a
    negative value indicates a halo effect, where cuts also raised sales of other items. Interpret
    it alongside its ``standard_error``. Both are null if a department's cuts did not raise sales.
    """
    weekly_stats = _with_gain_and_loss(_department_weeks(histories, calendar))
    moments = [expr(sql).alias(name) for name, sql in MOMENTS.items()]
    store_stats = _with_pooled_share(
        weekly_stats.groupBy(*DEPARTMENT_KEYS).agg(*moments).filter("n_cuts > 0")
    )
    store_stats = store_stats.selectExpr(
        "*", "excess * signal / (excess * signal + noise) as trust"
    )
    # The between-store variance (excess) is itself an estimate, so add its standard error (doubt).
    store_estimates = store_stats.selectExpr(
        *DEPARTMENT_KEYS,
        "n_cuts",
        "extra_units",
        "pooled + excess * pull_gain * surplus / (excess * signal + noise) as share",
        """(excess + doubt) * noise / ((excess + doubt) * signal + noise)
            + pow(1 - trust, 2) * pooled_noise as variance""",
    )
    pooled_estimates = store_stats.groupBy("dept_id", col("pooled").alias("share")).agg(
        F.sum("n_cuts").alias("n_cuts"),
        F.sum("extra_units").alias("extra_units"),
        F.max("pooled_noise").alias("variance"),
    )
    return store_estimates.unionByName(
        pooled_estimates, allowMissingColumns=True
    ).selectExpr(
        *DEPARTMENT_KEYS,
        "n_cuts",
        "extra_units",
        "share * extra_units as cannibalised_units",
        "share as cannibalised_share",
        "sqrt(variance) as standard_error",
    )


def _with_pooled_share(store_moments: DataFrame) -> DataFrame:
    """Add the department's ``pooled`` share and its variance to each store's ``MOMENTS``.

    ``surplus`` is a store's residual: ``pull_gain`` times the deviation of its share from the
    pooled share, plus an error with variance ``noise``. ``excess`` is the between-store variance of
    the true shares, and ``doubt`` is the standard error of ``excess``.
    """

    def with_department_stats(df: DataFrame, **agg_exprs: str) -> DataFrame:
        df = checkpoint(df)
        aggregates = [expr(sql).alias(name) for name, sql in agg_exprs.items()]
        return join_skewed(df, df.groupBy("dept_id").agg(*aggregates), ["dept_id"])

    pooled_share_sql = "if(sum(pull_gain) > 0, sum(pull_loss) / sum(pull_gain), null)"
    residuals = with_department_stats(
        store_moments, pooled=pooled_share_sql
    ).selectExpr(
        "*",
        "pull_loss - pooled * pull_gain as surplus",
        "abs(loss_noise - 2 * pooled * joint_noise + pooled * pooled * gain_noise) + 1e-9 as noise",
        "pull_gain * pull_gain as signal",
    )
    return with_department_stats(
        residuals.selectExpr("*", "surplus * surplus / noise as misfit"),
        excess="greatest(0, try_divide(sum(misfit) - count(*) + 1, sum(signal / noise)))",
        doubt="ifnull(try_divide(sqrt(2 * (count(*) - 1)), sum(signal / noise)), 0)",
        pooled_noise="try_divide(sum(noise), pow(sum(pull_gain), 2))",
    )


def _department_weeks(histories: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Sum current and prior mean units of discounted and stable-price items per department-week."""
    return (
        with_prior_week_stats(histories, calendar)
        .groupBy(*DEPARTMENT_KEYS, "week_no")
        .agg(
            expr("count_if(is_cut) as n_cuts"),
            expr(
                "sum(if(is_cut, prior_units * ln(prior_price / sell_price), 0)) as pull"
            ),
            expr("sum(if(is_cut, units, 0)) as cut_units"),
            expr("sum(if(is_cut, prior_units, 0)) as cut_prior"),
            expr("sum(if(is_steady, units, 0)) as steady_units"),
            expr("sum(if(is_steady, prior_units, 0)) as steady_prior"),
        )
    )


def _with_gain_and_loss(weekly_stats: DataFrame) -> DataFrame:
    store_week_window = Window.partitionBy("store_id", "week_no")
    lookback_window = (
        Window.partitionBy(*DEPARTMENT_KEYS)
        .orderBy("week_no")
        .rangeBetween(-PRIOR_WEEKS, -1)
    )
    other_dept_units, other_dept_prior_units = (
        F.sum(name).over(store_week_window) - col(name) + TRAFFIC_SMOOTHING_UNITS
        for name in ("steady_units", "steady_prior")
    )
    # Earlier cuts lower the baseline used to measure the loss, so subtract their incremental units
    # from the gain to match.
    prior_extra_units = (
        coalesce(F.sum("extra_units").over(lookback_window), lit(0)) / PRIOR_WEEKS
    )
    return (
        weekly_stats.withColumn("traffic", other_dept_units / other_dept_prior_units)
        .withColumn("extra_units", expr("cut_units - traffic * cut_prior"))
        .withColumn("gain", col("extra_units") - prior_extra_units)
        .withColumn("loss", expr("traffic * steady_prior - steady_units"))
    )


def markdown_cannibalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cannibalisation from in-store price cuts within each store and department."""
    tables = RetailTables(spark, data_dir)
    return cannibalised_shares(tables.units, tables.calendar, tables.prices)


def online_cannibalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cannibalisation from online price cuts within each web shop and department."""
    tables = RetailTables(spark, data_dir)
    histories = web_shop_histories(tables.read("online_sales"), tables.calendar)
    return shares_by_department(histories, tables.calendar)
