"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from forecourt import Datasets
from forecourt.operators.search import filter_inventory
from forecourt.plans.datasets import DATASET_NAMES
from forecourt.queries import catalog, plain_sql
from forecourt.scale import joins
from forecourt.sources import scratch
from tests.builders import bag, get_query_plan, create_isolated_session
from tests.compare import assert_same_table, run_sql

JIT_METHOD_SIZE_LIMIT = 8000
MATCHING_QUERIES = [
    "repair_make_model",
    "strict_listing_fact",
    "search_inventory",
    "nearby_inventory",
    "loan_quotes",
    "misspelled_make_suggestions",
]


@pytest.mark.parametrize("name", MATCHING_QUERIES)
def test_matching_avoids_cross_joins_and_broadcasts(
    strained, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    result = catalog()[name](strained, awkward_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|Python", get_query_plan(result)
    )
    assert_same_table(result, run_sql(plain_sql.render_sql(name), awkward_dir))


def test_small_make_lookup_does_not_shuffle(strained, sample_dir):
    assert "Exchange hashpartitioning" not in get_query_plan(
        Datasets.read(strained, sample_dir).graded
    )


def test_inventory_shuffles_once_after_partial_aggregation(spark, sample_dir):
    plan = get_query_plan(Datasets.read(spark, sample_dir).consumer_inventory)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan.split("Exchange hashpartitioning")[1]


def test_unused_source_columns_are_pruned(spark, sample_dir):
    def get_scanned_columns(df):
        schemas = re.findall(
            "ReadSchema: struct<(id:.*)>", get_query_plan(df, "formatted")
        )
        return set(re.findall(r"(\w+):", ",".join(schemas)))

    datasets = Datasets.read(spark, sample_dir)
    pruned_columns = set(datasets.raw_listings.columns) - get_scanned_columns(
        datasets.consumer_inventory
    )
    assert pruned_columns == {"description", "image_url", "loaded_at"}
    rule_columns = {
        "id",
        "price",
        "vin",
        "manufacturer",
        "model",
        "odometer",
        "title_status",
    }
    assert get_scanned_columns(datasets.vehicles("listing_price")) == rule_columns | {
        "posting_date"
    }


def test_single_search_pushes_down_range_filters(spark, sample_dir):
    inventory_df = catalog()["consumer_inventory"](spark, sample_dir)
    state = inventory_df.filter("state IS NOT NULL").first().state
    filtered_df = filter_inventory(
        inventory_df, state=f" {state.lower()}", make=None, max_price=20_000
    )
    assert "LessThanOrEqual(listing_price,20000)" in get_query_plan(
        filtered_df, "formatted"
    )
    assert bag(filtered_df) == bag(
        inventory_df.filter(inventory_df.state == state).filter(
            "listing_price <= 20000"
        )
    )
    with pytest.raises(TypeError, match="colour"):
        filter_inventory(inventory_df, colour="red")


@pytest.mark.parametrize("name", ["shopper_shortlist", "spot_check_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_query_plan(catalog()[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", DATASET_NAMES)
def test_codegen_stays_within_jit_method_size_limit(spark, sample_dir, name):
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    code = get_query_plan(getattr(Datasets.read(session, sample_dir), name), "codegen")
    method_sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert max(method_sizes) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "name",
    [
        "data_test_report",
        "check_unique_listing_ids",
        "check_required_values",
        "check_excluded_titles",
    ],
)
def test_data_quality_checks_scan_source_at_most_twice(
    spark, sample_dir, name, monkeypatch
):
    plans, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, folder: plans.append(get_query_plan(df))
        or original_store(df, folder),
    )
    plans.append(get_query_plan(catalog()[name](spark, sample_dir)))
    assert len(re.findall(r"FileScan parquet \[id#", "".join(plans))) == 2
