"""Tests for table publishing, catalog registration, data quality checks and the delivery pipeline."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from forecourt import STRICT_RULES, Datasets, Rules, cli
from forecourt.functions.sql import with_sql_columns
from forecourt.operators import checks, profiling
from forecourt.plans.build import Sources, build_all_datasets
from forecourt.plans.datasets import DATASET_NAMES
from forecourt.plans.delivery import DeliveryPipeline
from forecourt.sources import files
from forecourt.sources.csv_load import HEADER
from forecourt.sources.published import publish_table
from tests.builders import (
    ad,
    bag,
    columns,
    make_datasets,
    make_review,
    collect_sorted,
    stop_before_commit,
    write_data_folder,
)


def test_readers_see_only_latest_committed_version(spark, tmp_path):
    path = tmp_path / "shown"
    publish_table(columns(spark, x=[1, 2]), str(path))
    (path / "_notes.txt").write_text("not ours")
    publish_table(columns(spark, x=[3]), str(path))
    with stop_before_commit("shown"):
        publish_table(columns(spark, x=[4]), str(path))

    assert pq.read_table(path).to_pydict() == {"x": [3]}
    assert collect_sorted(spark.read.parquet(str(path), recursiveFileLookup=True)) == [
        (3,)
    ]
    assert (path / "_notes.txt").read_text() == "not ours"
    (previous_version_dir,) = tmp_path.glob("shown.versions/retired-*")
    assert collect_sorted(spark.read.parquet(str(previous_version_dir))) == [(1,), (2,)]

    publish_table(columns(spark, x=[5]).limit(0), str(path))
    assert pq.read_table(path).to_pydict() == {"x": []}


def test_failed_draft_rename_preserves_previous_version(spark, tmp_path):
    def fail_on_draft_rename(spark, source, target, original_rename=files.rename):
        if "/draft-" in source:
            raise OSError("no room")
        original_rename(spark, source, target)

    publish_table(columns(spark, x=[1]), f"{tmp_path}/shown")
    with patch.object(files, "rename", fail_on_draft_rename), pytest.raises(OSError):
        publish_table(columns(spark, x=[2]), f"{tmp_path}/shown")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/shown")) == [(1,)]


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        publish_table(columns(spark, x=[1]), str(tmp_path))


def test_all_datasets_stay_registered_across_rebuilds(spark, tmp_path):
    listings = [
        ad(1, vin=" a", manufacturer=""),
        ad(1, price=1),
        ad(2, price=0),
        ad(3, title_status=None),
    ]
    reviews = [make_review(1, "approved"), make_review(2, "rejected")]
    data_dir = write_data_folder(
        tmp_path, raw_listings=listings, listing_reviews=reviews
    )
    for rules in STRICT_RULES, Rules(normalize_vins=True, blank_make_is_null=True):
        build_all_datasets(
            spark, Sources.in_folder(data_dir), f"{tmp_path}/out", rules, "shop"
        )
        reader_session, expected = spark.newSession(), Datasets.read(
            spark, data_dir, rules
        )
        for name in DATASET_NAMES:
            assert (
                reader_session.table(f"shop.{name}").dtypes
                == getattr(expected, name).dtypes
            )
            assert bag(reader_session.table(f"shop.{name}")) == bag(
                getattr(expected, name)
            )
    table_types = {
        table.name: table.tableType
        for table in reader_session.catalog.listTables("shop")
    }
    assert (table_types["stage_listings"], table_types["consumer_inventory"]) == (
        "VIEW",
        "EXTERNAL",
    )


def test_data_dictionary_counts_nulls_and_includes_empty_tables(spark):
    df = columns(spark, id=[1, 2, None], name=["", None, None])
    assert collect_sorted(
        profiling.build_data_dictionary({"full": df, "none": df.limit(0)})
    ) == [
        ("full", "id", 1, "bigint", 3, 1),
        ("full", "name", 2, "string", 3, 2),
        ("none", "id", 1, "bigint", 0, 0),
        ("none", "name", 2, "string", 0, 0),
    ]


def test_check_latest_flags_missing_stale_duplicate_and_orphaned_vehicles(spark):
    history = [ad(1, lat=float("nan")), ad(2), ad(3), ad(4, vin="v3"), ad(5), ad(5)]
    inventory = [history[0], ad(3), ad(5), ad(5), ad(6), ad(7), ad(7)]
    violations_df = checks.check_latest(
        *(
            make_datasets(spark, listings).listing_fact
            for listings in (history, inventory)
        )
    )
    assert collect_sorted(violations_df) == [
        ("V2",),
        ("V3",),
        ("V5",),
        ("V6",),
        ("V7",),
    ]


def test_check_command_detects_corrupted_published_inventory(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, raw_listings=[ad(1), ad(2)])
    output_dir = f"{tmp_path}/out"
    published = build_all_datasets(spark, Sources.in_folder(data_dir), output_dir)
    assert cli.main(["check", data_dir, output_dir]) == 0
    corrupted_df = with_sql_columns(
        published["consumer_inventory"], mileage="mileage + listing_id - 1"
    )
    publish_table(corrupted_df, f"{output_dir}/consumer_inventory")
    assert cli.main(["check", data_dir, output_dir]) == 1


def test_delivery_publishes_despite_failed_check_and_is_safe_to_retry(spark, tmp_path):
    datasets = make_datasets(spark, [ad(1), ad(2)])
    pipeline = DeliveryPipeline(
        spark, f"{tmp_path}/shop", datasets.manufacturers, datasets.listing_reviews
    )
    pipeline.initialize(datasets.raw_listings)
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(f"{HEADER}\n2,900,v9,kia,rio,,0,,,,,,clean,,,,,,91,0\nbroken")

    with stop_before_commit("consumer_inventory"):
        pipeline.deliver("monday", str(csv_path))
    assert collect_sorted(spark.read.parquet(pipeline.inventory_path), "vin") == [
        ("V1",),
        ("V2",),
    ]
    for _ in range(2):
        vehicles_df, report_df = pipeline.deliver("monday", str(csv_path))
        changes = collect_sorted(vehicles_df, "vin", "change_type")
        assert changes == [("V1", "unchanged"), ("V2", "removed"), ("V9", "added")]
    assert collect_sorted(
        report_df.filter("NOT passed"), "test_name", "violations"
    ) == [("in_range", 1)]
    assert collect_sorted(spark.read.parquet(pipeline.inventory_path), "vin") == [
        ("V1",),
        ("V9",),
    ]
    assert collect_sorted(
        pipeline.advertisements.rejected_records("monday"), "csv_text"
    ) == [("broken",)]
