"""Tests for data skew, where a many-to-many join on one hot store-item key would never finish."""

import re

import pytest

from tests.support import PRICES_SCHEMA, assert_rows_equal, get_physical_plan, week_of
from tillroll.operators.joins import prepare_skew_join
from tillroll.operators.series import daily_series
from tillroll.plans.audit.price_coverage import find_duplicate_prices
from tillroll.plans.demand.assortment import recommended_items
from tillroll.plans.demand.effects import fitted_effects
from tillroll.plans.demand.lost_sales import stock_outs
from tillroll.plans.demand.similarity import closest_peers
from tillroll.plans.estimates.sale_values import value_histogram
from tillroll.plans.loading.csv_schemas import infer_file_schemas
from tillroll.plans.reports.rankings import top_stores

N_ROWS = 1_000_000
WEEK = week_of(1)


@pytest.fixture
def units(spark):
    return spark.range(N_ROWS).selectExpr(
        "'N' store_id", "'TEA' item_id", "1 + int(id % 2) d_1"
    )


@pytest.fixture
def prices(spark):
    key_exprs = ("'N' store_id", "'TEA' item_id", f"{WEEK} week")
    return spark.range(N_ROWS).selectExpr(*key_exprs, "0.01D sell_price")


@pytest.fixture
def inputs(units, calendar, prices):
    """Checkpoint units and prices so the optimiser can't constant-fold the join keys."""
    return units.checkpoint(), calendar, prices.checkpoint()


def test_revenue_includes_every_join_match(inputs):
    assert_rows_equal(top_stores(*inputs, n_days=1), [("N", 0.015 * N_ROWS**2, 1)])


def test_audit_reports_excess_revenue_from_duplicate_prices(inputs):
    audit = find_duplicate_prices(*inputs).select(
        "n_rows", "n_prices", "excess_revenue"
    )
    assert_rows_equal(audit, [(N_ROWS, 1, 0.015 * N_ROWS * (N_ROWS - 1))])


def test_value_histogram_avoids_join_explosion(inputs):
    assert_rows_equal(
        value_histogram(*inputs), [("N", cents, N_ROWS**2 // 2) for cents in (1.0, 2.0)]
    )


def test_daily_series_aggregates_all_rows_of_hot_key(units):
    assert_rows_equal(daily_series(units), [("N", "TEA", [3 * N_ROWS // 2])])


@pytest.fixture
def splitting(many_tasks):
    """Return a session with auto-broadcast disabled and a 1 KB skewed partition threshold."""
    many_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    many_tasks.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    many_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return many_tasks


def has_skew_join(plan: str, join_key: str) -> bool:
    return bool(re.search(rf"Join\(skew=true\) \[{join_key}#\d+, _key_hash", plan))


@pytest.mark.parametrize(
    "analysis", [fitted_effects, closest_peers, recommended_items, stock_outs]
)
def test_jobs_use_skew_join_for_hot_store_key(
    splitting, run_with_plans, frame, calendar, analysis
):
    df = splitting.range(6000, numPartitions=4).selectExpr(
        "concat('S', if(id < 60, id div 2, 0)) as store_id",
        "md5(string(id)) as item_id",
        "1 as d_1",
    )
    extra_args = (
        [calendar, frame(PRICES_SCHEMA, [], splitting)]
        if analysis is stock_outs
        else []
    )
    assert has_skew_join(run_with_plans(analysis, df, *extra_args).plan, "store_id")


def test_schema_inference_uses_skew_join_for_large_file(splitting, run_with_plans):
    lines = splitting.range(20_000, numPartitions=4).selectExpr(
        "concat('F', if(id < 60, id div 2, 0)) as file_name",
        "if(id < 60, 1 + id % 2, id) as line_no",
        "md5(string(id)) as line_text",
    )
    assert has_skew_join(run_with_plans(infer_file_schemas, lines).plan, "file_name")


def test_join_with_aggregate_splits_hot_key_only_after_prepare_skew_join(splitting):
    df = splitting.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id < 50, id, 0) as key"
    )
    totals = df.groupBy("key").count()

    plain_join = df.join(totals, "key")
    skew_join = df.join(prepare_skew_join(totals), "key")

    assert_rows_equal(skew_join, plain_join)
    assert "skew=true" in get_physical_plan(skew_join)
    assert "skew=true" not in get_physical_plan(plain_join)
