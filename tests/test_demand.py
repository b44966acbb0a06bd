"""Tests for demand models against brute-force results and synthetic patterns in small tables."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import (
    PRICES_SCHEMA,
    assert_rows_equal,
    query_duckdb,
    with_sample_dataset,
    to_sorted_rows,
    parametrize_jobs,
    week_of,
)
from tillroll.operators.series import daily_series
from tillroll.plans.demand.assortment import (
    LatentFactorModel,
    recommend_new_items,
    generate_candidates,
    recommended_items,
)
from tillroll.plans.demand.effects import ConvergenceError, fitted_effects
from tillroll.plans.demand.lost_sales import compare_with_shelf_checks, stock_outs
from tillroll.plans.demand.patterns import (
    find_peak_windows,
    cohort_ageing,
    classify_demand,
    detect_spikes,
    find_unlikely_gaps,
)
from tillroll.plans.demand.seasons import cluster_profiles
from tillroll.plans.demand.similarity import closest_peers
from tillroll.sources.tables import RetailTables

SALES_SPANS_SQL = """SELECT store_id, item_id, sum(units) AS units, min(day_no) AS first_day,
                  max(day_no) AS last_day
           FROM series WHERE units > 0 GROUP BY store_id, item_id"""


def test_spike_threshold_is_exclusive(wide):
    # The preceding 28 days have mean 5 and standard deviation 1.
    units = wide([("N", "AT", [4, 6] * 14 + [10]), ("N", "ABOVE", [4, 6] * 14 + [11])])
    assert_rows_equal(
        detect_spikes(daily_series(units)), [("N", "ABOVE", 29, 11, 5.0, 1.0)]
    )


def test_gap_requires_at_least_ten_expected_units(wide):
    gap = [0] * 7 + [1] * 6
    units = wide([("N", "AT", [14, *gap]), ("N", "BELOW", [13, *gap])])
    assert_rows_equal(
        find_unlikely_gaps(daily_series(units)), [("N", "AT", 2, 8, 7, 10.0)]
    )


def test_variation_at_threshold_is_classified_as_erratic(wide):
    classes = classify_demand(
        daily_series(wide([("N", "AT", [3, 17]), ("N", "BELOW", [4, 17])]))
    )
    assert_rows_equal(
        classes.select("item_id", "demand_class"),
        [("AT", "erratic"), ("BELOW", "smooth")],
    )


def test_peak_window_ties_resolve_to_earliest(wide):
    series = daily_series(wide([("N", "TEA", [1, 0, 2, 3, -9, 5, None])]))
    assert_rows_equal(find_peak_windows(series, n_days=2), [("N", "TEA", 3, 5, 1)])


def test_cohorts_include_only_new_series_and_complete_periods(wide, calendar):
    sales = {
        "OLD": [0, 1, 1, 1, 1, 1],
        "TEA": [0, 0, 4, 1, 0, 0],
        "JAM": [0, 0, 0, 2, 0, 9],
    }
    series = daily_series(wide([("N", *row) for row in sales.items()]))
    expected = [(date(2019, 1, 1), 0, 2, 2, 7), (date(2019, 1, 1), 1, 1, 0, 0)]
    assert_rows_equal(cohort_ageing(series, calendar, period_days=2), expected)


@parametrize_jobs("store_item_effects")
def test_fitted_units_match_store_and_item_totals(result, data_dir):
    spans = [
        (*row[:3], row[4] - row[3] + 1)
        for row in query_duckdb(data_dir, SALES_SPANS_SQL)
    ]
    assert_rows_equal(result.select(range(4)), spans)
    rows = result.to_pandas()
    product = rows.days_on_sale * rows.store_factor * rows.item_factor
    assert np.allclose(rows.expected_units, product)
    for dimension in ("store", "item"):
        groups = rows.groupby(f"{dimension}_id")
        assert np.allclose(groups.expected_units.sum(), groups.units.sum(), rtol=0.001)
        assert (groups[f"{dimension}_factor"].nunique() == 1).all()
        assert (rows[f"{dimension}_factor"] > 0).all()


def test_fit_converges_quickly_when_stores_share_only_one_item(wide):
    # Standard iterative proportional fitting needs 181 iterations on this input.
    rows = [
        (f"S{n}", f"I{n + k}", [units])
        for n in range(6)
        for k, units in enumerate([1000, 100])
    ]
    fitted = fitted_effects(wide(rows), max_sweeps=25).toPandas()
    assert np.allclose(
        fitted.groupby("store_id").expected_units.sum(), 1100, rtol=0.001
    )


def test_fit_raises_when_not_converged(wide):
    with pytest.raises(ConvergenceError):
        fitted_effects(wide([("N", "TEA", [1]), ("S", "TEA", [9])]), max_sweeps=1)


@parametrize_jobs("seasonal_clusters")
def test_series_are_assigned_to_nearest_centroid(result, data_dir):
    monthly_means = query_duckdb(
        data_dir,
        f"""SELECT store_id, item_id, list(rate ORDER BY month_no) FROM (
                SELECT store_id, item_id, month(cal_date) AS month_no, avg(series.units) AS rate
                FROM series JOIN ({SALES_SPANS_SQL}) USING (store_id, item_id) JOIN calendar USING (day_no)
                WHERE day_no BETWEEN first_day AND last_day AND last_day - first_day >= 365
                GROUP BY ALL
            ) GROUP BY ALL""",
    )
    rows, monthly_means = to_sorted_rows(result), sorted(monthly_means)
    assert [row[:2] for row in rows] == [row[:2] for row in monthly_means]
    if not rows:
        return
    profiles = np.array([np.divide(rates, sum(rates)) for _, _, rates in monthly_means])
    cluster_ids, labels = np.unique([row[2] for row in rows], return_inverse=True)
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert list(cluster_ids) == [0, 1, 2, 3, 4]
    assert np.allclose([row[3] for row in rows], assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_shapes", [1, 2])
def test_few_distinct_profiles_form_one_cluster_each(spark, frame, tmp_path, n_shapes):
    shapes = np.eye(12)[:n_shapes].tolist()
    rows = [(store, f"I{n}", shape) for store in "NS" for n, shape in enumerate(shapes)]
    profiles = frame("store_id string, item_id string, profile array<double>", rows)

    clustered = cluster_profiles(profiles, f"{tmp_path}/summary")

    assert_rows_equal(clustered.select("distance"), [(0.0,)] * len(rows))
    summary = spark.read.parquet(f"{tmp_path}/summary")
    assert_rows_equal(summary.drop("cluster_no"), [(2, shape) for shape in shapes])


@parametrize_jobs("similar_demand_items")
def test_similar_items_have_high_recall_against_exact_search(result, data_dir):
    weekly_sales = query_duckdb(
        data_dir,
        """SELECT item_id, list(units ORDER BY week) FROM (
               SELECT item_id, week, CAST(sum(greatest(unit_sales, 0)) AS DOUBLE) AS units
               FROM cells WHERE item_id IS NOT NULL AND day_no <= 1911 GROUP BY ALL
           ) GROUP BY item_id HAVING min(units) < max(units)""",
    )
    item_index = {item: i for i, (item, _) in enumerate(weekly_sales)}
    exact = np.corrcoef([units for _, units in weekly_sales]) if weekly_sales else None
    assert (
        len({row[:2] for row in to_sorted_rows(result)})
        == len(result)
        == 5 * len(weekly_sales)
    )
    n_hits = 0
    for item, neighbour, correlation, _ in to_sorted_rows(result):
        assert item != neighbour
        assert correlation == pytest.approx(
            exact[item_index[item], item_index[neighbour]], abs=1e-9
        )
        n_hits += correlation >= np.sort(exact[item_index[item]])[-6] - 1e-9
    assert n_hits >= 0.95 * len(result)
    by_item = result.to_pandas().sort_values("neighbour_rank").groupby("item_id")
    assert by_item.correlation.is_monotonic_decreasing.all()


def test_store_peers_are_exact_across_blocks(wide):
    rng = np.random.default_rng(2)
    sales = rng.integers(1, 4, (30, 12)) * (rng.random((30, 12)) < 0.3)
    sales[20:] = sales[0] * np.arange(1, 11)[:, None]
    sales = sales[sales.any(axis=1)]
    units = wide(
        [(f"S{s}", f"I{i}", [int(sales[s, i])]) for s, i in zip(*sales.nonzero())]
    )
    normalised = sales / np.linalg.norm(sales, axis=1, keepdims=True)
    cosines = (normalised @ normalised.T).round(9) * (1 - np.eye(len(sales)))
    ranked = [
        (
            f"S{s}",
            f"S{peer}",
            cosines[s, peer],
            1 + (cosines[s] > cosines[s, peer]).sum(),
        )
        for s, peer in zip(*cosines.nonzero())
    ]
    assert_rows_equal(
        closest_peers(units, 3, panel_stores=8), [row for row in ranked if row[3] <= 3]
    )


@parametrize_jobs("lost_sales_estimate")
def test_lost_sales_occur_only_in_gaps_between_sales(result, data_dir, dataset):
    gaps = query_duckdb(
        data_dir,
        """SELECT store_id, item_id,
                  lag(day_no) OVER (PARTITION BY store_id, item_id ORDER BY day_no) + 1, day_no - 1
           FROM series WHERE units > 0""",
    )
    assert (len(result) == 0) == (dataset == "empty")
    assert set(to_sorted_rows(result.select(range(4)))) <= set(gaps)
    assert all(units > 0 for units in result["lost_units"].to_pylist())


def test_stock_outs_exclude_slow_sellers_and_store_closures(wide, frame, calendar):
    sales = np.random.default_rng(4).poisson([[6], [30], [0.1]], (3, 300))
    sales[0, 100:114] = 0
    sales[:, 220:230] = 0
    units = wide(
        [
            ("N", item, series)
            for item, series in zip(["TEA", "JAM", "OIL"], sales.tolist())
        ]
    )
    prices = frame(
        PRICES_SCHEMA,
        [("N", "TEA", week_of(n), 2.0 if n <= 105 else 9.0) for n in range(1, 300)],
    )

    (stock_out,) = stock_outs(units, calendar, prices).collect()

    assert (stock_out.item_id, stock_out.first_day, stock_out.last_day) == (
        "TEA",
        101,
        114,
    )
    assert stock_out.lost_units == pytest.approx(14 * 6, rel=0.15)
    assert stock_out.lost_revenue == pytest.approx(2.0 * stock_out.lost_units, abs=0.01)


def test_stock_outs_exclude_gap_between_isolated_sale_and_launch(wide, frame, calendar):
    sales = [1] + [0] * 569 + [9] * 60 + [0] * 10 + [9] * 60
    stock_outs_df = stock_outs(
        wide([("N", "TEA", sales), ("N", "JAM", [5] * 700)]),
        calendar,
        frame(PRICES_SCHEMA, []),
    )
    assert_rows_equal(
        stock_outs_df.select("item_id", "first_day", "last_day", "lost_units"),
        [("TEA", 631, 640, 90.0)],
    )


def test_lost_sales_exclude_unlisted_weeks(wide, frame, calendar):
    sales = [9] * 70 + [0] * 28 + [9] * 70
    unlisted_days = {"N": range(71, 99), "S": range(78, 99)}
    prices = [
        (store, "TEA", week_of(n), 2.0)
        for store in "NS"
        for n in range(1, 169)
        if n not in unlisted_days[store]
    ]
    stock_outs_df = stock_outs(
        wide([(store, "TEA", sales) for store in "NS"]),
        calendar,
        frame(PRICES_SCHEMA, prices),
    )
    assert_rows_equal(
        stock_outs_df.select("store_id", "unlisted_days", "lost_units", "lost_revenue"),
        [("S", 21, 63.0, 126.0)],
    )


def test_detects_injected_stock_outs_with_few_false_positives(spark, folders, tmp_path):
    rows = pq.read_table(f"{folders['sf0.01']}/daily_units.parquet").to_pandas()
    window_sales = rows[[f"d_{day_no}" for day_no in range(944, 1068)]]
    has_unique_key = ~rows.duplicated(["store_id", "item_id"], keep=False)
    steady_sellers = rows[has_unique_key & ((window_sales > 0).mean(axis=1) > 0.7)]
    steady_sellers = steady_sellers.dropna(subset=["store_id", "item_id"])[::3]
    rows.loc[steady_sellers.index, [f"d_{day_no}" for day_no in range(1000, 1012)]] = 0
    tables = RetailTables(spark, folders["sf0.01"])
    pq.write_table(
        pa.Table.from_pandas(rows, to_arrow_schema(tables.units.schema)),
        tmp_path / "units",
    )

    before, after = (
        {row[:4] for row in stock_outs(units, tables.calendar, tables.prices).collect()}
        for units in (tables.units, spark.read.parquet(str(tmp_path / "units")))
    )

    injected_keys = set(zip(steady_sellers.store_id, steady_sellers.item_id))
    detected = {
        row
        for row in after
        if row[:2] in injected_keys and row[2] <= 1000 and row[3] >= 1011
    }
    assert len(injected_keys) >= 10
    assert len(detected) >= 0.9 * len(injected_keys) and len(detected) >= 0.9 * len(
        after - before
    )


@with_sample_dataset
@parametrize_jobs("stock_out_accuracy")
def test_most_shelf_checks_during_stock_outs_confirm_them(result):
    totals = result.to_pandas().sum()
    assert totals.n_confirmed > 0.6 * totals.n_in_spell > 20
    assert totals.n_empty < 0.1 * totals.n_checks


def test_shelf_checks_are_validated_and_deduplicated(frame, calendar):
    stock_outs_df = frame(
        "store_id string, item_id string, first_day int, last_day int",
        [("N", "TEA", 5, 6)],
    )
    observations = [
        ("d_5", "empty"),
        ("d_6", "stocked"),
        ("d_6", "empty"),
        ("d_7", "empty"),
        ("d_0", "empty"),
        ("d_5", "low"),
    ]
    rows = [
        (check_id, "N", "TEA", *check) for check_id, check in enumerate(observations)
    ] * 2
    checks = frame(
        "check_id long, store_id string, item_id string, d string, shelf_state string",
        rows,
    )
    assert_rows_equal(
        compare_with_shelf_checks(stock_outs_df, checks, calendar),
        [("N", 4, 3, 3, 2, 2 / 3, 2 / 3)],
    )


@parametrize_jobs("assortment_recommendations")
def test_recommends_up_to_five_new_items_per_store(result, data_dir):
    carried = {row[:2] for row in query_duckdb(data_dir, SALES_SPANS_SQL)}
    items = {item for _, item in carried}
    recommendations = result.to_pandas().sort_values("item_rank")
    for store in {store for store, _ in carried}:
        missing_items = {item for item in items if (store, item) not in carried}
        store_recommendations = recommendations[recommendations.store_id == store]
        assert set(store_recommendations.item_id) <= missing_items
        assert list(store_recommendations.item_rank) == list(
            range(1, min(5, len(missing_items)) + 1)
        )
        assert store_recommendations.predicted_daily_units.is_monotonic_decreasing


def test_store_preferences_generalise_to_held_out_items(wide):
    # Even stores prefer even items and odd stores prefer odd items. Two of each are held out per store.
    rows = [
        (f"S{store}", f"I{item}", [12 if (store + item) % 2 == 0 else 2])
        for store in range(16)
        for item in range(16)
        if (item - store) % 16 >= 4
    ]
    recommendations = recommended_items(wide(rows), n_items=2).collect()
    expected = {
        (f"S{s}", f"I{(s + offset) % 16}") for s in range(16) for offset in (0, 2)
    }
    assert {(row.store_id, row.item_id) for row in recommendations} == expected
    assert all(
        row.predicted_daily_units == pytest.approx(12, rel=0.2)
        for row in recommendations
    )


def test_pruned_scoring_matches_brute_force(frame):
    rng = np.random.default_rng(6)
    store_factors = rng.normal(0, 0.6, (12, 3))
    item_factors = rng.normal(0, 0.6, (80, 3))
    item_effects = rng.normal(0, 1, 80)
    is_carried = rng.random((12, 80)) < 0.4
    stores = [
        (f"S{s}", 0.0, factors) for s, factors in enumerate(store_factors.tolist())
    ]
    items = [
        (f"I{i}", item_effects[i], factors)
        for i, factors in enumerate(item_factors.tolist())
    ]
    model = LatentFactorModel(
        frame("store_id string, store_effect double, taste array<double>", stores),
        frame("item_id string, item_effect double, traits array<double>", items),
    )
    pairs = [(f"S{s}", f"I{i}") for s, i in zip(*is_carried.nonzero())]

    actual = recommend_new_items(
        model, frame("store_id string, item_id string", pairs), 3
    )

    top_items = np.where(
        is_carried, np.inf, -item_effects - store_factors @ item_factors.T
    ).argsort(axis=1)[:, :3]
    expected = [
        (f"S{s}", f"I{i}", rank + 1) for (s, rank), i in np.ndenumerate(top_items)
    ]
    assert_rows_equal(actual.select("store_id", "item_id", "item_rank"), expected)


def test_outlier_store_does_not_inflate_candidates_for_other_stores(frame):
    rng = np.random.default_rng(7)
    store_factors = [*rng.normal(0, 0.1, (20, 3)).tolist(), [9.0, 9.0, 9.0]]
    stores = frame(
        "store_id string, taste array<double>",
        [(f"S{s}", factors) for s, factors in enumerate(store_factors)],
    )
    carried = stores.selectExpr("store_id", "'I0' as item_id")
    candidate_counts = []
    for n_items in (500, 4000):
        rows = [
            (f"I{i}", rng.normal(), rng.normal(0, 0.3, 3).tolist())
            for i in range(n_items)
        ]
        model = LatentFactorModel(
            stores,
            frame("item_id string, item_effect double, traits array<double>", rows),
        )
        candidate_counts.append(
            generate_candidates(model, carried, 5).where("store_id != 'S20'").count()
        )
    assert max(candidate_counts) < 20 * 20
