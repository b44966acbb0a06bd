"""Tests for sketch-based and sampled estimates against exact results."""

import math
import re
import random
from collections import Counter

import pyarrow.parquet as pq

from tests.support import (
    PRICES_SCHEMA,
    query_duckdb,
    with_sample_dataset,
    to_sorted_rows,
    parametrize_jobs,
    week_of,
    wide_table,
)
from tillroll.plans.estimates.best_sellers import summarise_items
from tillroll.plans.estimates.distinct_items import (
    estimate_item_counts,
    monthly_item_sketches,
)
from tillroll.plans.estimates.sampled_revenue import estimated_revenue


@parametrize_jobs("approx_distinct_items")
def test_distinct_item_estimates_are_within_five_percent(result, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT store_id, month_start, count(DISTINCT item_id) FROM sales
           WHERE store_id IS NOT NULL AND item_id IS NOT NULL
           GROUP BY CUBE (store_id, month_start)""",
    )
    for (*key, estimate), (*expected_key, n_items) in zip(
        to_sorted_rows(result), to_sorted_rows(exact), strict=True
    ):
        assert key == expected_key
        assert abs(estimate - n_items) <= max(2, 0.05 * n_items)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, calendar):
    units = spark.range(120_000).selectExpr(
        "string(id % 2) as store_id", "string(id div 2) as item_id", "1 as d_1"
    )
    sketches = monthly_item_sketches(units, calendar)
    assert all(len(row.sketch) < 17_000 for row in sketches.collect())
    assert all(
        abs(row.n_items / 60_000 - 1) < 0.05
        for row in estimate_item_counts(sketches).collect()
    )


@parametrize_jobs("approx_best_sellers")
def test_best_sellers_include_heavy_hitters_and_exclude_low_volume_items(
    result, data_dir
):
    exact = query_duckdb(
        data_dir,
        """SELECT sales_year, item_id, sum(unit_sales) AS units,
                  sum(units) OVER (PARTITION BY sales_year)
           FROM sales WHERE item_id IS NOT NULL GROUP BY sales_year, item_id""",
    )
    reported = {
        (year, item): metrics for year, item, *metrics in to_sorted_rows(result)
    }
    assert len(reported) == len(result)
    for year, item, units, total in exact:
        if (year, item) in reported:
            estimate, reported_total = reported.pop((year, item))
            assert reported_total == total
            assert units >= 0.004 * total
            assert abs(estimate - units) <= 0.001 * total
        else:
            assert units < 0.005 * total
    assert not reported


def test_summary_at_capacity_preserves_size_limit_total_and_error_bound(spark, frame):
    rng = random.Random(1)
    rows = [
        (2020, f"I{int(rng.paretovariate(0.5))}", rng.randint(1, 9))
        for _ in range(5000)
    ]
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    sales = frame(
        "sales_year int, item_id string, units bigint", rows, small_batch_session
    )
    exact = Counter()
    for _, item, units in rows:
        exact[item] += units

    summary = summarise_items(sales.coalesce(1), n_counters=20).collect()

    estimates = {row.item_id: row.units for row in summary if row.item_id is not None}
    assert len(estimates) <= 20 < len(exact)
    assert sum(row.units for row in summary) == exact.total()
    assert all(
        0 <= exact[item] - estimates.get(item, 0) <= exact.total() / 21
        for item in exact
    )


@parametrize_jobs("sampled_store_revenue")
def test_sampled_revenue_is_within_sampling_error(result, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT store_id, count(*), sum(unit_sales * coalesce(price, 0)),
                  sum(pow(unit_sales * coalesce(price, 0), 2))
           FROM sales LEFT JOIN (
               SELECT store_id, item_id, week, sum(sell_price) AS price FROM prices GROUP BY ALL
           ) USING (store_id, item_id, week) GROUP BY store_id""",
    )
    for actual, expected in zip(
        to_sorted_rows(result), to_sorted_rows(exact), strict=True
    ):
        assert actual[:2] == expected[:2]
        _, n_sales, n_sampled, estimate = actual
        assert abs(n_sampled - n_sales / 10) <= 2 * math.sqrt(n_sales) + 1
        assert abs(estimate - expected[2]) <= 18 * math.sqrt(expected[3])


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    spark, frame, calendar, tmp_path
):
    rows = [("N", "TEA", [1, 0])] * 3000 + [("N", "TEA", [0, 1])] * 1000
    pq.write_table(wide_table(rows), tmp_path / "units.parquet", row_group_size=500)

    def run_estimate(max_partition_bytes: str, seed: int = 0):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        prices = frame(PRICES_SCHEMA, [("N", "TEA", week_of(1), 2.0)], session)
        units = session.read.parquet(str(tmp_path))
        return estimated_revenue(units, calendar, prices, seed=seed).first()

    baseline = run_estimate("1g")
    assert baseline.n_sales == 4000
    assert 300 < baseline.n_sampled < 500
    assert baseline.estimated_revenue == 10 * 2.0 * baseline.n_sampled
    assert run_estimate("500") == baseline != run_estimate("1g", seed=1)


@with_sample_dataset
@parametrize_jobs("sampled_store_revenue")
def test_sales_are_sampled_in_one_scan_before_any_shuffle(outcome):
    final_plan = outcome.plan.split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*\bd_1#", final_plan)) == 1
    assert not re.search(r"(Exchange|Aggregate).*cells", outcome.plan)
