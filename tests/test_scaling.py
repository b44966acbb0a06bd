"""Tests that broadcast, shuffle and partition sizes grow no faster than a job's input."""

from collections import Counter
from datetime import UTC, datetime
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import PRICES_SCHEMA, assert_rows_equal, get_physical_plan, week_of
from tillroll.functions.matrices import column_agreements
from tillroll.operators import neighbours, pairwise, sizing
from tillroll.operators.series import daily_series
from tillroll.plans.demand import lost_sales
from tillroll.plans.forecasting import reconciliation
from tillroll.plans.forecasting.demand_features import stand_ins
from tillroll.plans.forecasting.demand_model import forecast_demand
from tillroll.plans.loading.price_table import PriceTable
from tillroll.plans.pricing.across_stores import price_spreads
from tillroll.sources.tables import PRICE_CHANGES_SCHEMA


def test_reconciliation_stores_each_series_once_without_broadcast(
    wide, calendar, run_with_plans, monkeypatch
):
    row_counts = []
    original_at_each_case = reconciliation._at_each_case

    def spy_at_each_case(*args):
        leaves_df = original_at_each_case(*args)
        row_counts.append(leaves_df.count())
        return leaves_df

    monkeypatch.setattr(reconciliation, "_at_each_case", spy_at_each_case)
    rows = [
        (store, item, "R", "FOOD", None, [2] * 420)
        for store in "NS"
        for item in ("TEA", None)
    ]
    units_df = wide(rows, reconciliation.LEAF_KEYS)

    result, plan = run_with_plans(reconciliation.coherent_forecasts, units_df, calendar)

    assert row_counts == [4] and "Broadcast" not in plan
    assert max(result["reconciled_forecast"].to_pylist()) == pytest.approx(4 * 14)


def test_synthetic_points_preserve_moment_matrix():
    rng = np.random.default_rng(1)
    examples = rng.normal(3, 1, (500, 5)) * [0, 1, 0, 100, 0.01] + [1, 0, 0, 0, 0]
    moments = examples.T * rng.random(500) @ examples

    points, weight = stand_ins(moments)

    design_matrix = np.column_stack([np.ones(len(points)), points])
    assert np.allclose(
        weight * design_matrix.T @ design_matrix, moments, rtol=1e-10, atol=0
    )


def test_demand_model_fits_on_fewer_rows_than_examples(
    wide, frame, calendar, tmp_path, monkeypatch
):
    training_stats = []
    original_fit = LinearRegression.fit

    def spy_fit(self, df):
        training_stats.extend(df.selectExpr("count(*)", "sum(weight)").first())
        return original_fit(self, df)

    monkeypatch.setattr(LinearRegression, "fit", spy_fit)
    forecast_demand(
        wide([("N", "TEA", [3] * 588)]),
        calendar,
        frame(PRICES_SCHEMA, []),
        str(tmp_path),
    )

    n_rows, total_weight = training_stats
    n_examples = 5 * 28
    assert n_rows < n_examples / 4 and total_weight == pytest.approx(
        n_examples * 4**-1.5
    )


def test_panel_entries_are_shuffled_once_regardless_of_tile_count(frame, monkeypatch):
    rows = [
        (f"S{s}", f"I{i}", [1.0, s % 2, None]) for s in range(8) for i in range(100)
    ]
    entries_df = frame("store_id string, item_id string, values array<double>", rows)
    panels = pairwise.Panels(entries_df, ["item_id"], F.min("store_id"), 1)
    tiles = list(combinations(range(8), 2))
    shuffled_row_counts = []
    original_apply = GroupedData.applyInArrow

    def spy_apply(self, *args):
        shuffled_row_counts.append(self._df.count())
        return original_apply(self, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    tiles_df = frame("left_panel bigint, right_panel bigint", tiles)
    matches_df = panels.compare(
        tiles_df, column_agreements, lambda counts: counts[1] == 200
    )

    assert max(shuffled_row_counts) < 2 * len(rows)
    assert_rows_equal(
        matches_df, [(f"S{a}", f"S{b}", 200.0) for a, b in tiles if a % 2 == b % 2]
    )
    expected_overlaps = [
        (a, b, 200.0 if a % 2 == b % 2 else 100.0) for a, b in tiles if a + 1 < b
    ]
    assert_rows_equal(panels.distant_overlaps(), expected_overlaps)


def test_nearest_neighbour_sort_passes_do_not_grow_with_input(frame, monkeypatch):
    pass_counts = Counter()
    original_ordered = neighbours._ordered

    def spy_ordered(*args):
        pass_counts[n_points] += 1
        return original_ordered(*args)

    monkeypatch.setattr(neighbours, "_ordered", spy_ordered)
    for n_points in (400, 6400):
        vectors = np.random.default_rng(2).normal(size=(n_points, 16))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        rows = zip(map(str, range(n_points)), vectors.tolist())
        points_df = frame("id string, vector array<double>", rows)
        neighbours.nearest_neighbours(points_df, 2, cell_size=25)
    assert pass_counts[6400] <= pass_counts[400]


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Size tasks for 200 default-width rows and return a task count above the session's parallelism."""
    monkeypatch.setattr(sizing, "TASK_BYTES", sizing.estimate_bytes(200))
    return 2 * max(spark.sparkContext.defaultParallelism, 8)


def make_price_rows(n_items: int) -> list[tuple]:
    """Build ten price rows per item, covering two stores and five weeks."""
    return [
        (store, f"I{item}", week_of(7 * week + 1), price)
        for item in range(n_items)
        for store, price in (("N", 1.0), ("S", 2.0))
        for week in range(5)
    ]


def get_max_partition_rows(df) -> int:
    return max(Counter(df.select(spark_partition_id()).collect()).values())


def test_price_spreads_bounds_partition_size(frame, calendar, small_tasks):
    rows = make_price_rows(20 * small_tasks)
    spreads_df = price_spreads(frame(PRICES_SCHEMA, rows), calendar)
    assert get_max_partition_rows(spreads_df) <= 200
    assert_rows_equal(
        spreads_df, {(item, week, 2, 1.0, 1.5, 2.0, "N") for _, item, week, _ in rows}
    )


def test_stock_outs_drops_daily_units_before_store_join(
    wide, frame, calendar, monkeypatch
):
    join_input_columns = []
    original_join = lost_sales.join_skewed

    def spy_join(df, *args):
        join_input_columns.extend(df.columns)
        return original_join(df, *args)

    monkeypatch.setattr(lost_sales, "join_skewed", spy_join)
    units_df = wide([("N", "TEA", [9] * 60 + [0] * 10 + [9] * 60)])
    stock_outs_df = lost_sales.stock_outs(units_df, calendar, frame(PRICES_SCHEMA, []))

    assert join_input_columns == ["store_id", "item_id", "gaps"]
    assert_rows_equal(
        stock_outs_df.select("first_day", "last_day", "lost_units"), [(61, 70, 90.0)]
    )


def test_price_load_and_merge_bound_partition_size(spark, frame, tmp_path, small_tasks):
    rows = make_price_rows(20 * small_tasks)
    changed_at = datetime(2024, 5, 1, tzinfo=UTC)
    changes = [
        (n, *row[:3], None, "remove", changed_at, None)
        for n, row in enumerate(rows[:5])
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = PriceTable(session, str(tmp_path))

    table.load(frame(PRICES_SCHEMA, rows, session).coalesce(1))
    table.merge(frame(PRICE_CHANGES_SCHEMA, changes, session))

    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 400
    )
    assert_rows_equal(table.read().drop("change_id"), rows[5:])


@pytest.mark.parametrize(("n_copies", "n_shuffles"), [(1, 1), (500, 2)])
def test_daily_series_bounds_partition_size(wide, small_tasks, n_copies, n_shuffles):
    rows = [("N", f"I{item}", [item] * 56) for item in range(30 * small_tasks)]
    series_df = daily_series(wide(rows + [("S", "TEA", [1] * 56)] * n_copies))
    assert get_physical_plan(series_df).count("Exchange") == n_shuffles
    assert get_max_partition_rows(series_df) <= 60
    assert_rows_equal(series_df, [*rows, ("S", "TEA", [n_copies] * 56)])
