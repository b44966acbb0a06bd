"""Store similarity by item mix, and item similarity by weekly sales correlation."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from tillroll.functions import arrays
from tillroll.functions.matrices import top_n_mask, column_products
from tillroll.operators.joins import join_skewed
from tillroll.operators.neighbours import nearest_neighbours
from tillroll.operators.pairwise import (
    STORES_PER_PANEL,
    TILE_KEYS,
    Panels,
    non_adjacent_tiles,
)
from tillroll.operators.ranking import top_n
from tillroll.operators.reshape import all_days
from tillroll.operators.series import selling_spans, sum_by_day
from tillroll.sources.calendar import DAYS_PER_WEEK
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import RetailTables

SIMILARITY_DECIMALS = 9
N_PLANES = 32
# Well above the floating-point error of a cosine similarity bound.
BOUND_TOLERANCE = 1e-5


def closest_peers(
    units: DataFrame, n_peers: int = 5, panel_stores: int = STORES_PER_PANEL
) -> DataFrame:
    """Return each store's top ``n_peers`` peers by cosine similarity of total units per item.

    The result is exact and includes all ties. Stores with no items in common are never peers.
    """

    def candidate_mask(cosines: np.ndarray) -> np.ndarray:
        return top_n_mask(cosines[0], n_peers, slack=2 * 10**-SIMILARITY_DECIMALS)

    def rank_peers(pairs: DataFrame) -> DataFrame:
        symmetric_pairs = "stack(2, store_id, other_store_id, other_store_id, store_id)"
        peers = (
            pairs.selectExpr(f"{symmetric_pairs} as (store_id, peer_store_id)", "total")
            .groupBy("store_id", "peer_store_id")
            .agg(F.round(F.max("total"), SIMILARITY_DECIMALS).alias("similarity"))
        )
        return top_n(peers, "similarity", n_peers, "peer_rank", by=["store_id"])

    panels = Panels(
        _normalised_store_vectors(units),
        ["item_id"],
        _hyperplane_signature(),
        panel_stores,
    )
    pairs = checkpoint(
        panels.compare(panels.near_tiles(), column_products, candidate_mask)
    )
    if panels.has_distant_tiles():
        tiles = _candidate_tiles(panels, rank_peers(pairs), n_peers)
        pairs = pairs.union(panels.compare(tiles, column_products, candidate_mask))
    return rank_peers(pairs)


def _normalised_store_vectors(units: DataFrame) -> DataFrame:
    """``store_id, item_id, values``: each store's units by item, scaled to length 1."""
    totals = checkpoint(
        selling_spans(units).selectExpr("store_id", "item_id", "double(units)")
    )
    norms = totals.groupBy("store_id").agg(expr("sqrt(sum(units * units)) as norm"))
    with_norms = join_skewed(totals, norms, ["store_id"])
    return checkpoint(
        with_norms.selectExpr("store_id", "item_id", "array(units / norm) as values")
    )


def _hyperplane_signature() -> Column:
    """Return a store's random-hyperplane LSH signature. Cosine-similar stores share most bits."""
    projections = [
        F.sum(col("values")[0] * F.hash("item_id", lit(n))) for n in range(N_PLANES)
    ]
    return array([projection > 0 for projection in projections])


def _candidate_tiles(panels: Panels, peers: DataFrame, n_peers: int) -> DataFrame:
    """Return the non-adjacent tiles that could match or beat a store's current lowest-ranked peer.

    A panel's stores lie within an angular ``radius`` of its centroid. By the triangle inequality,
    the angle between two stores is at least the angle between their centroids minus both radii.
    """
    total = arrays.sum_doubles(flatten("entries.values"))
    centroids = panels.entries.select(
        "item_id", "panel", "entries", total.alias("centre")
    )
    projections = (
        centroids.select("panel", "centre", inline("entries"))
        .groupBy("panel", "slot")
        .agg(expr("sum(centre * values[0]) as along"))
    )
    radii = projections.groupBy("panel").agg(
        expr("sqrt(sum(along)) as length"),
        expr("acos(least(1, min(along) / sqrt(sum(along)))) as radius"),
    )
    nth_similarity = when(count("*") >= n_peers, F.min("similarity")).alias("last")
    thresholds = (
        panels.seats.join(
            peers.groupBy("store_id").agg(nth_similarity), "store_id", "left"
        )
        .groupBy("panel")
        .agg(expr("min(ifnull(last, 0)) as bar"))
    )
    bounds = checkpoint(
        radii.join(thresholds, "panel").select("panel", struct("*").alias("shape"))
    )
    return (
        non_adjacent_tiles(centroids.drop("entries"), ["item_id"])
        .groupBy(*TILE_KEYS)
        .agg(expr("sum(left.centre * right.centre) as product"))
        .join(bounds.toDF("left_panel", "a"), "left_panel")
        .join(bounds.toDF("right_panel", "b"), "right_panel")
        .withColumn("angle", expr("acos(least(1, product / a.length / b.length))"))
        .filter(
            f"cos(greatest(0, angle - a.radius - b.radius)) + {BOUND_TOLERANCE} >= least(a.bar, b.bar)"
        )
    )


def correlated_items(units: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Find each item's nearest neighbours by correlation of chain-wide weekly units.

    Weekly series are mean-centred and L2-normalised, so their dot product is the Pearson
    correlation. Correlations are exact, but the neighbour search is approximate. Items with
    constant weekly sales are excluded because their correlation is undefined.
    """
    history = all_days(units)
    days = history[: len(history) - len(history) % DAYS_PER_WEEK]
    weekly_sales = sum_by_day(
        units.dropna(subset="item_id"), days, ["item_id"], step=DAYS_PER_WEEK
    )
    vectors = weekly_sales.filter("array_min(units) < array_max(units)").select(
        col("item_id").alias("id"), arrays.standardise("units").alias("vector")
    )
    return nearest_neighbours(vectors, n_neighbours).selectExpr(
        "id as item_id",
        "neighbour_id",
        "greatest(-1D, least(1D, score)) as correlation",
        "neighbour_rank",
    )


def store_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's five most similar peers by item mix."""
    return closest_peers(RetailTables(spark, data_dir).units)


def similar_demand_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's five approximate nearest neighbours by weekly sales correlation."""
    return correlated_items(RetailTables(spark, data_dir).units)
