"""Assortment recommendations per store, from state best sellers and a latent factor model."""

from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
)

from tillroll.functions import arrays
from tillroll.functions.literals import array_literal
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.joins import join_skewed, prepare_skew_join
from tillroll.operators.numbering import with_row_key
from tillroll.operators.range_gaps import top_missing_items
from tillroll.operators.ranking import first_n
from tillroll.operators.series import selling_spans
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import RetailTables

# Pseudo-count of average observations that shrinks each store and item effect towards zero.
EFFECT_SHRINKAGE = 0.5
# Most items are sold in few stores, so their factors would overfit with weaker regularisation.
FACTOR_REG_PARAM = 0.15
BUCKETS_PER_LOG_UNIT = 16
SALTS_PER_BUCKET = 16
# Stores are bucketed by factor norm, in geometric steps from the smallest norm worth distinguishing.
FACTOR_NORM_STEP = 1.5
MIN_FACTOR_NORM = 0.05


def unsold_best_sellers(units: DataFrame, n_items: int = 5) -> DataFrame:
    """For each store, return the top items by units sold in its state that it has never sold."""
    store_sales = checkpoint(
        selling_spans(units, ["state_id", *STORE_ITEM_KEY]).drop("days_on_sale")
    )
    state_sales = checkpoint(
        store_sales.groupBy("state_id", "item_id").agg(
            F.sum("units").alias("state_units"), count("*").alias("n_stores")
        )
    )
    gaps = top_missing_items(
        store_sales, state_sales, "state_units", n_items, by=["state_id"]
    )
    return gaps.select(
        "state_id", *STORE_ITEM_KEY, "state_units", "n_stores", "gap_rank"
    )


class LatentFactorModel(NamedTuple):
    """Model of log daily units as ``store_effect + item_effect + dot(taste, traits)``.

    The ``taste`` and ``traits`` columns hold the store and item latent factors, respectively.
    """

    stores: DataFrame
    items: DataFrame


def fit_latent_factors(
    spans: DataFrame, n_factors: int = 4, seed: int = 0
) -> LatentFactorModel:
    """Fit a ``LatentFactorModel`` to the checkpointed output of ``selling_spans``.

    Store size and item popularity effects are removed first. The residuals capture store-item
    affinity and are factorised by alternating least squares (ALS).
    """

    def estimate_effect(residual_sql: str, name: str) -> Column:
        return expr(f"sum({residual_sql}) / (count(*) + {EFFECT_SHRINKAGE})").alias(
            name
        )

    rates = spans.selectExpr(*STORE_ITEM_KEY, "ln(units / days_on_sale) as log_rate")
    global_mean = rates.agg(avg("log_rate")).first()[0]
    rates = rates.withColumn("log_rate", col("log_rate") - global_mean)
    initial_item_effects = rates.groupBy("item_id").agg(
        estimate_effect("log_rate", "item_effect")
    )
    stores = (
        rates.join(prepare_skew_join(initial_item_effects), "item_id")
        .groupBy("store_id")
        .agg(estimate_effect("log_rate - item_effect", "store_effect"))
    )
    stores = checkpoint(with_row_key(stores, "store_id", "user"))
    items = (
        join_skewed(rates, stores, ["store_id"])
        .groupBy("item_id")
        .agg(estimate_effect("log_rate - store_effect", "item_effect"))
    )
    items = checkpoint(with_row_key(items, "item_id", "item"))
    residuals = (
        join_skewed(rates, stores, ["store_id"])
        .join(items, "item_id")
        .selectExpr("user", "item", "log_rate - store_effect - item_effect as rating")
    )
    als = ALS(rank=n_factors, maxIter=8, regParam=FACTOR_REG_PARAM, seed=seed)
    als_model = als.setNumBlocks(
        spans.sparkSession.sparkContext.defaultParallelism
    ).fit(checkpoint(residuals))
    store_factors = stores.join(
        als_model.userFactors.toDF("user", "taste"), "user"
    ).select(
        "store_id", (col("store_effect") + global_mean).alias("store_effect"), "taste"
    )
    item_factors = items.join(
        als_model.itemFactors.toDF("item", "traits"), "item"
    ).drop("item")
    return LatentFactorModel(checkpoint(store_factors), checkpoint(item_factors))


def recommend_new_items(
    model: LatentFactorModel, carried_items: DataFrame, n_items: int = 5
) -> DataFrame:
    """Return each store's exact top ``n_items`` by predicted sales, excluding items it carries.

    Only the items from ``generate_candidates`` are scored. ``taste_lift`` is the multiplier that
    the latent factors contribute to the prediction.
    """
    return _top_candidates(
        generate_candidates(model, carried_items, n_items), model, n_items
    ).selectExpr(
        *STORE_ITEM_KEY,
        "exp(store_effect + appeal) as predicted_daily_units",
        "exp(appeal - item_effect) as taste_lift",
        "item_rank",
    )


def generate_candidates(
    model: LatentFactorModel, carried_items: DataFrame, n_items: int
) -> DataFrame:
    """Return the items that each store doesn't carry and that could rank in its top ``n_items``.

    An item's score (``appeal``) is its effect plus the dot product of the store and item factors.
    The Cauchy-Schwarz inequality gives it an upper bound (``ceiling``) for each bucket of store
    factor norms (``strength``). Scoring a store's missing items with the highest bounds sets a
    threshold, and items whose bound in the store's bucket cannot reach it are pruned.
    """
    norm_bucket = ceil(
        log(
            FACTOR_NORM_STEP,
            greatest(arrays.l2_norm("taste") / MIN_FACTOR_NORM, lit(1)),
        )
    )
    stores = model.stores.select("store_id", norm_bucket.alias("strength"))
    distinct_buckets = [
        bucket for (bucket,) in stores.select("strength").distinct().collect()
    ]
    max_store_norm = MIN_FACTOR_NORM * F.pow(lit(FACTOR_NORM_STEP), "strength")
    items = checkpoint(
        model.items.withColumn(
            "strength", explode(array_literal(distinct_buckets, "bigint"))
        )
        .withColumn(
            "ceiling",
            col("item_effect") + arrays.l2_norm("traits") * max_store_norm + 1e-9,
        )
        .withColumn("band", floor(col("ceiling") * BUCKETS_PER_LOG_UNIT))
        .withColumn("salt", pmod(F.hash("item_id"), SALTS_PER_BUCKET))
    )
    carried_with_bucket = checkpoint(
        join_skewed(carried_items.select(*STORE_ITEM_KEY), stores, ["store_id"])
    )
    initial_candidates = top_missing_items(
        carried_with_bucket, items, "ceiling", n_items, by=["strength"]
    )
    join_keys = ["strength", "band", "salt"]
    return (
        _top_candidates(initial_candidates, model, n_items)
        .groupBy("store_id", "strength")
        .agg(
            floor(F.min("appeal") * BUCKETS_PER_LOG_UNIT).alias("bar"),
            F.max("band").alias("top"),
        )
        .selectExpr("store_id", "strength", "explode(sequence(bar, top)) as band")
        .withColumn(
            "salt", explode(array_literal(list(range(SALTS_PER_BUCKET)), "int"))
        )
        # Prevent AQE from coalescing these small partitions, since the join fans out their rows.
        .repartition(get_shuffle_partitions(carried_items.sparkSession), *join_keys)
        .join(items, join_keys)
        .join(carried_items, list(STORE_ITEM_KEY), "left_anti")
    )


def _top_candidates(
    candidates: DataFrame, model: LatentFactorModel, n_items: int
) -> DataFrame:
    score = col("item_effect") + arrays.dot("taste", "traits")
    scored = join_skewed(candidates, model.stores, ["store_id"]).withColumn(
        "appeal", score
    )
    return first_n(
        scored, [desc("appeal"), "item_id"], n_items, "item_rank", ["store_id"]
    )


def recommended_items(units: DataFrame, n_items: int = 5) -> DataFrame:
    """Fit a latent factor model to the sales and return the output of ``recommend_new_items``."""
    spans = checkpoint(selling_spans(units))
    if spans.isEmpty():
        return spans.selectExpr(
            *STORE_ITEM_KEY,
            "0D as predicted_daily_units",
            "0D as taste_lift",
            "0 as item_rank",
        )
    return recommend_new_items(fit_latent_factors(spans), spans, n_items)


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, report the five best sellers in its state that it has never sold."""
    return unsold_best_sellers(RetailTables(spark, data_dir).units)


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, recommend the five items it doesn't carry with the highest predicted sales."""
    return recommended_items(RetailTables(spark, data_dir).units)
