"""Cross-store price comparisons: price dispersion and price zone clustering."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    xxhash64,
)

from tillroll.functions.matrices import column_agreements, spanning_forest_mask
from tillroll.operators import blocks
from tillroll.operators.components import connected_components
from tillroll.operators.joins import prepare_skew_join
from tillroll.operators.pairwise import STORES_PER_PANEL, Panels
from tillroll.operators.sizing import estimate_bytes, spread
from tillroll.operators.weekly_prices import weekly_price_blocks
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import RetailTables

ITEM_WEEK_KEYS = ("item_id", "period", "week")
PRICE_BLOCK_KEYS = ("item_id", "block")


def price_spreads(prices: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Compute the exact min, median and max price of each item-week priced in two or more stores.

    Prices are repartitioned by item and ``period`` while still packed in blocks. All later
    aggregations and windows include those keys, so they need no further shuffle.
    """
    packed = weekly_price_blocks(prices, calendar).withColumn("period", col("block"))
    item_week_window = Window.partitionBy(*ITEM_WEEK_KEYS)
    lower_median = expr("min(if(2 * n_up_to >= n_stores, sell_price, null))")
    upper_median = expr("min(if(2 * n_up_to > n_stores, sell_price, null))")
    return (
        blocks.unpack_blocks(
            spread(packed, estimate_bytes(prices.count()), "item_id", "period"),
            "week_no",
        )
        .filter("prices is not null")
        .withColumns(
            {"week": calendar.week_code("week_no"), "sell_price": col("prices")}
        )
        .groupBy(*ITEM_WEEK_KEYS, "sell_price")
        .agg(count("*").alias("n_at_price"), F.min("store_id").alias("store_id"))
        .withColumn(
            "n_up_to", F.sum("n_at_price").over(item_week_window.orderBy("sell_price"))
        )
        .withColumn("n_stores", F.sum("n_at_price").over(item_week_window))
        .filter("n_stores > 1")
        .groupBy(*ITEM_WEEK_KEYS)
        .agg(
            F.max("n_stores").alias("n_stores"),
            F.min("sell_price").alias("min_price"),
            ((lower_median + upper_median) / 2).alias("median_price"),
            F.max("sell_price").alias("max_price"),
            min_by("store_id", "sell_price").alias("cheapest_store_id"),
        )
        .drop("period")
    )


def assign_price_zones(
    prices: DataFrame,
    calendar: SalesCalendar,
    min_shared: int = 50,
    min_equal_percent: int = 80,
    panel_stores: int = STORES_PER_PANEL,
) -> DataFrame:
    """Return each priced store's zone, identified by its lowest ``store_id``, and the zone size.

    Two stores share an edge if they have at least ``min_shared`` priced item-weeks in common and
    their prices match in at least ``min_equal_percent`` percent of those. Zones are the connected
    components of this graph.
    """
    if min(min_shared, min_equal_percent) < 1:
        raise ValueError("A link must rest on at least one equal price")

    def build_edge_mask(counts: np.ndarray) -> np.ndarray:
        n_shared, n_equal = counts
        return spanning_forest_mask(
            (n_shared >= min_shared) & (100 * n_equal >= min_equal_percent * n_shared)
        )

    def compute_zones(edges: DataFrame) -> DataFrame:
        components = connected_components(edges).withColumnRenamed("node", "store_id")
        stores = panels.seats.join(components, "store_id", "left")
        return stores.select(
            "panel", "store_id", coalesce("root", "store_id").alias("zone_id")
        )

    price_blocks = checkpoint(
        weekly_price_blocks(prices, calendar).withColumnRenamed("prices", "values")
    )
    # MinHash signature: the more price blocks two stores share, the more likely each hash matches.
    signature = array(
        [F.min(xxhash64(lit(seed), *PRICE_BLOCK_KEYS, "values")) for seed in range(8)]
    )
    panels = Panels(price_blocks, PRICE_BLOCK_KEYS, signature, panel_stores)
    zones = compute_zones(
        panels.compare(panels.near_tiles(), column_agreements, build_edge_mask).drop(
            "total"
        )
    )
    if panels.has_distant_tiles():
        tiles = _candidate_tiles(panels, zones, min_shared * min_equal_percent / 100)
        edges = panels.compare(tiles, column_agreements, build_edge_mask).drop("total")
        zones = compute_zones(edges.union(zones.drop("panel")))
    zone_sizes = zones.groupBy("zone_id").agg(count("*").alias("zone_size"))
    return zones.join(prepare_skew_join(zone_sizes), "zone_id").select(
        "store_id", "zone_id", "zone_size"
    )


def _candidate_tiles(panels: Panels, zones: DataFrame, min_overlap: float) -> DataFrame:
    """Return the distant tiles whose panels share enough prices and are not yet a single zone."""
    panel_zones = zones.groupBy("panel").agg(
        expr("if(min(zone_id) = max(zone_id), min(zone_id), null)")
    )
    return (
        panels.distant_overlaps()
        .filter(col("n_common") >= min_overlap)
        .join(panel_zones.toDF("left_panel", "left_zone"), "left_panel")
        .join(panel_zones.toDF("right_panel", "right_zone"), "right_panel")
        .filter("(left_zone = right_zone) is not true")
    )


def price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's weekly price dispersion across stores."""
    tables = RetailTables(spark, data_dir)
    return price_spreads(tables.prices, tables.calendar)


def price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into zones that share a price list."""
    tables = RetailTables(spark, data_dir)
    return assign_price_zones(tables.prices, tables.calendar)
