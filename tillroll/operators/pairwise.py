"""Exact pairwise store comparison as a tiled matrix product.

A self-join on item would emit every store pair once per shared item. Instead, stores are grouped
into panels, and each pair of panels forms a tile whose totals are accumulated in a small matrix.
Only the few pairs selected from each tile are materialized as rows.

Items are hash-partitioned into shards of bounded size, and each shard computes partial sums for all
tiles. A comparison therefore shuffles each entry once, however many tiles its panel belongs to.

Similar stores are sorted together, so tiles of adjacent panels contain most relevant pairs. A job
compares those first, then uses the results to prune the distant tiles before comparing the rest.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    pmod,
    size,
    struct,
    to_json,
    xxhash64,
)

from tillroll.functions.matrices import Entries, to_sparse_entries, count_common_values
from tillroll.operators.joins import join_skewed, hint_sort_merge
from tillroll.operators.numbering import with_row_index
from tillroll.operators.sizing import estimate_bytes, required_partitions
from tillroll.sources.scratch import checkpoint

STORES_PER_PANEL = 256
FEATURES_PER_STEP = 256
TILE_KEYS = ("left_panel", "right_panel")
TILE_SCHEMA = "left_panel bigint, right_panel bigint"

MeasureFn = Callable[[Entries, Entries, int], np.ndarray]
PairSelector = Callable[[np.ndarray], np.ndarray]
Batches = Iterator[pa.RecordBatch]


class Panels:
    """Stores ordered by ``sort_key`` and grouped into panels of size ``panel_stores``.

    ``entries`` has one row per ``store_id`` and ``feature_columns``, with equal-length ``values``
    arrays. ``sort_key`` is an aggregate over a store's entries that tends to sort similar stores
    together. It affects performance only, never the result. Features with the same value in their
    first column are assigned to the same shard.
    """

    def __init__(
        self,
        entries: DataFrame,
        feature_columns: Sequence[str],
        sort_key: Column,
        panel_stores: int,
    ):
        stores = entries.groupBy("store_id").agg(sort_key.alias("likeness"))
        indexed_stores = checkpoint(
            with_row_index(stores, ["likeness", "store_id"], "seat").drop("likeness")
        )
        n_stores = indexed_stores.count()
        n_entries, n_values = entries.agg(count("*"), F.max(size("values"))).first()
        self._n_values = n_values or 0
        self._n_shards = required_partitions(
            entries.sparkSession, estimate_bytes(n_entries, self._n_values)
        )
        self._feature = list(feature_columns)
        self._width = max(min(n_stores, panel_stores), 1)
        self.n_panels = math.ceil(n_stores / self._width)
        self.seats = indexed_stores.withColumn("panel", expr(f"seat div {self._width}"))
        self.entries = checkpoint(
            join_skewed(entries, self.seats, ["store_id"])
            .groupBy(*feature_columns, "panel")
            .agg(
                expr(f"collect_list((seat % {self._width} as slot, values)) as entries")
            )
        )

    def near_tiles(self) -> DataFrame:
        """Return the tiles that pair each panel with itself and with the next panel."""
        panels = self.seats.sparkSession.range(self.n_panels).toDF("left_panel")
        tiles = panels.selectExpr(
            "*", "explode(array(left_panel, left_panel + 1)) as right_panel"
        )
        return tiles.filter(col("right_panel") < self.n_panels)

    def has_distant_tiles(self) -> bool:
        return self.n_panels > 2

    def compare(
        self, tiles: DataFrame, measure: MeasureFn, selector: PairSelector
    ) -> DataFrame:
        """Return ``store_id, other_store_id, total`` for selected pairs, in one or both directions.

        ``measure`` maps two panels' entries for a batch of features to one or more store-by-store
        matrices, which are summed over all features. ``selector`` takes a tile's stacked sums and
        returns a mask of the pairs to keep. ``total`` is the pair's value in the first matrix.
        """
        tile_requests = checkpoint(tiles.select(*TILE_KEYS)).selectExpr(
            "left_panel as panel",
            "right_panel",
            f"explode(sequence(0L, {self._n_shards - 1})) as shard",
        )
        shards = self._by_shard(
            self._sharded().unionByName(tile_requests, allowMissingColumns=True)
        )
        store_lookup = self.seats.select("seat", "store_id")
        return (
            _select_tile_pairs(shards, self._width, measure, selector)
            .join(store_lookup, "seat")
            .join(store_lookup.toDF("other_seat", "other_store_id"), "other_seat")
            .select("store_id", "other_store_id", "total")
        )

    def distant_overlaps(self) -> DataFrame:
        """Return distant tiles with ``n_common``, the count of values shared by both panels.

        A value is shared if it occurs at the same feature and array position.
        """
        n_panels, n_values = self.n_panels, self._n_values

        def count_overlaps(batches: Batches) -> Batches:
            shard = pa.Table.from_batches(batches)
            features = (
                shard["feature"].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            panels = shard["panel"].to_numpy()
            entry_lists = shard["entries"].combine_chunks()
            steps, feature_offsets = np.divmod(
                features.astype(np.int64), FEATURES_PER_STEP
            )
            totals = np.zeros((n_panels, n_panels))
            for step in range(steps.max() + 1):
                rows = np.flatnonzero(steps == step)
                entries = to_sparse_entries(entry_lists.take(rows))
                source_rows = rows[entries.rows // n_values]
                positions = (
                    feature_offsets[source_rows] * n_values + entries.rows % n_values
                )
                totals += count_common_values(
                    Entries(positions, panels[source_rows], entries.values), n_panels
                )
            tiles = np.triu(totals, 2).nonzero()
            yield pa.record_batch(
                {**dict(zip(TILE_KEYS, tiles)), "n_common": totals[tiles]}
            )

        shards = self._by_shard(self._sharded())
        partial_counts = shards.applyInArrow(
            count_overlaps, f"{TILE_SCHEMA}, n_common double"
        )
        return partial_counts.groupBy(*TILE_KEYS).agg(
            F.sum("n_common").alias("n_common")
        )

    def _sharded(self) -> DataFrame:
        shard = pmod(xxhash64(self._feature[0]), self._n_shards).alias("shard")
        feature = to_json(struct(*self._feature)).alias("feature")
        return self.entries.select(shard, feature, "panel", "entries")

    def _by_shard(self, df: DataFrame) -> GroupedData:
        # Repartition explicitly, or Spark would coalesce these small but compute-heavy partitions.
        return df.repartition(self._n_shards, "shard").groupBy("shard")


def non_adjacent_tiles(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Self-join on the ``on`` columns, keeping pairs whose panels are neither equal nor adjacent.

    The paired rows are returned as the structs ``left`` and ``right``, alongside ``TILE_KEYS``.
    """
    left, right = (
        df.select(*on, col("panel").alias(f"{side}_panel"), struct("*").alias(side))
        for side in ("left", "right")
    )
    return left.join(hint_sort_merge(right), list(on)).filter(
        "left_panel + 1 < right_panel"
    )


def _select_tile_pairs(
    shards: GroupedData, width: int, measure: MeasureFn, selector: PairSelector
) -> DataFrame:
    """Sum each tile and select its pairs. Shard rows with a ``right_panel`` specify the tiles."""

    def sum_features(batches: Batches) -> Batches:
        shard = pa.Table.from_batches(batches)
        tiles = shard.select(["panel", "right_panel"]).drop_null()
        shard = shard.drop_columns("right_panel").drop_null()
        features = (
            shard["feature"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        panels = shard["panel"].to_numpy()
        entry_lists = shard["entries"].combine_chunks()
        rows_by_panel = {
            panel: np.flatnonzero(panels == panel) for panel in np.unique(panels)
        }
        for tile in zip(*tiles.to_pydict().values()):
            if not all(panel in rows_by_panel for panel in tile):
                continue
            left, right = (rows_by_panel[panel] for panel in tile)
            _, left_idx, right_idx = np.intersect1d(
                features[left], features[right], return_indices=True
            )
            if not len(left_idx):
                continue
            splits = range(FEATURES_PER_STEP, len(left_idx), FEATURES_PER_STEP)
            totals = sum(
                measure(
                    *[to_sparse_entries(entry_lists.take(side)) for side in step], width
                )
                for step in zip(
                    np.split(left[left_idx], splits), np.split(right[right_idx], splits)
                )
            ).reshape(-1, width * width)
            cells = np.flatnonzero(totals.any(axis=0)).astype(np.int32)
            row = (*tile, cells.tobytes(), totals[:, cells].tobytes())
            if len(cells):
                yield pa.record_batch(
                    [[value] for value in row], [*TILE_KEYS, "cells", "totals"]
                )

    def select_pairs(key: tuple, batches: Batches) -> Batches:
        left_panel, right_panel = (panel.as_py() for panel in key)
        totals = None
        for batch in batches:
            for cell_bytes, total_bytes in zip(batch["cells"], batch["totals"]):
                cells = np.frombuffer(cell_bytes.as_buffer(), np.int32)
                shard_totals = np.frombuffer(total_bytes.as_buffer()).reshape(
                    -1, len(cells)
                )
                if totals is None:
                    totals = np.zeros((len(shard_totals), width, width))
                totals.reshape(len(shard_totals), -1)[:, cells] += shard_totals
        if left_panel == right_panel:
            totals[:, range(width), range(width)] = 0
        rows, columns = np.nonzero(selector(totals))
        store_indices = {
            "seat": left_panel * width + rows,
            "other_seat": right_panel * width + columns,
        }
        yield pa.record_batch({**store_indices, "total": totals[0, rows, columns]})

    partial_sums = shards.applyInArrow(
        sum_features, f"{TILE_SCHEMA}, cells binary, totals binary"
    )
    schema = "seat bigint, other_seat bigint, total double"
    return partial_sums.groupBy(*TILE_KEYS).applyInArrow(select_pairs, schema)
