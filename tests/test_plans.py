"""Tests for the physical plan properties that jobs need to scale to 1000x the data."""

import re

import pytest

from courtledger.plans import catalog
from courtledger.sources.dataset import load
from courtledger.stats.ratings import advanced_stats
from tests import plans

QUERIES = catalog.queries()


@pytest.fixture
def sample(spark, data_root):
    with plans.settings(spark, plans.NO_BROADCAST):
        yield str(data_root / "sf0.001")


def test_ratings_plan_has_two_joins_two_scans_and_no_python_udfs(spark, sample):
    ratings_df = advanced_stats(load(spark, sample, "box_scores"))
    ratings_df.collect()
    plan = plans.get_physical_plan(ratings_df)
    assert (plan.count("Join "), plan.count("FileScan")) == (2, 2)
    assert not re.search("Python|Broadcast|Window", plan)


def test_ratings_codegen_stays_under_jit_method_size_limit(spark, sample):
    with plans.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        codegen = plans.get_physical_plan(
            advanced_stats(load(spark, sample, "box_scores")), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8000


def test_single_rating_query_prunes_unused_columns(spark, sample):
    plan = plans.get_physical_plan(QUERIES["usage_rate"](spark, sample), "formatted")
    assert not re.search(r"ReadSchema: .*(player_name|assists|rebounds)", plan)


@pytest.mark.parametrize(
    "name", ["box_score_scan", "season_totals_scan", "csv_mapped_import"]
)
def test_parsing_uses_no_shuffle_or_python_udfs(spark, sample, name):
    assert not re.search(
        "Exchange|Python|Arrow", plans.get_physical_plan(QUERIES[name](spark, sample))
    )


@pytest.mark.parametrize(
    "name", ["resolve_by_name", "resolve_with_fallback", "validate_keys"]
)
def test_unbounded_tables_are_not_force_broadcast(spark, sample, name):
    assert not re.search(
        "Broadcast|Python", plans.get_physical_plan(QUERIES[name](spark, sample))
    )


@pytest.mark.parametrize("name", ["season_leaders", "nightly_top_performers"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plans.get_physical_plan(QUERIES[name](spark, sample)),
    )
