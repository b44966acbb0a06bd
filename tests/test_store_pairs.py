"""Tests that tile pruning in pairwise store comparisons preserves results and scales linearly."""

import numpy as np
import pytest

from tests.support import PRICES_SCHEMA, assert_rows_equal, week_of
from tillroll.operators.pairwise import Panels
from tillroll.plans.demand.similarity import closest_peers
from tillroll.plans.pricing.across_stores import assign_price_zones

PANEL_SIZE = 4
STORES_PER_KIND = 16


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of tiles passed to each Panels.compare call."""
    counts, original_compare = [], Panels.compare

    def spy_compare(self, tiles_df, *args):
        counts.append(tiles_df.count())
        return original_compare(self, tiles_df, *args)

    monkeypatch.setattr(Panels, "compare", spy_compare)
    return counts


@pytest.fixture
def peers(wide):
    def compute_peers(n_clusters: int, panel_stores: int):
        """Find peers for store clusters that each sell their own items plus one common to all stores."""
        rng = np.random.default_rng(1)
        rows = [
            (f"S{store}", item, [int(rng.integers(1000, 1030))])
            for store in range(n_clusters * STORES_PER_KIND)
            for item in ("STAPLE", *[f"I{store % n_clusters}_{n}" for n in range(4)])
        ]
        return closest_peers(wide(rows), 2, panel_stores)

    return compute_peers


@pytest.fixture
def zones(frame, calendar):
    def compute_zones(n_clusters: int, panel_stores: int):
        """Assign zones to store clusters that each share a price list.

        Each store has one outlier week. All price lists match in the first five weeks.
        """
        rows = [
            (
                f"S{store}",
                "TEA",
                week_of(7 * week + 1),
                1.0 + (week >= 5) * (store % n_clusters) + (week == store % 60) * 99,
            )
            for store in range(n_clusters * STORES_PER_KIND)
            for week in range(160)
        ]
        return assign_price_zones(
            frame(PRICES_SCHEMA, rows), calendar, panel_stores=panel_stores
        )

    return compute_zones


@pytest.mark.parametrize("analysis", ["peers", "zones"])
def test_tile_count_grows_subquadratically_with_store_count(
    request, tile_counts, analysis
):
    run_analysis = request.getfixturevalue(analysis)
    tile_totals = []
    for n_clusters in (3, 12):
        tile_counts.clear()
        pruned_result = run_analysis(n_clusters, PANEL_SIZE).toArrow()
        tile_totals.append(sum(tile_counts))
    assert tile_totals[1] < 8 * tile_totals[0]
    assert_rows_equal(pruned_result, run_analysis(12, 1000))
