"""Tests for the full build, incremental refresh and CLI."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from forecourt import STRICT_RULES, Datasets, cli, schemas
from forecourt.plans.build import Sources, build_all_datasets, rebuild_inventory
from forecourt.plans.datasets import DATASET_NAMES
from forecourt.plans.incremental import IncrementalInventory
from forecourt.sources.csv_load import HEADER
from forecourt.sources.review_store import ReviewStore
from forecourt.sources.tables import MissingColumnsError
from tests.builders import (
    MAKES,
    ad,
    bag,
    make_review,
    make_df,
    collect_sorted,
    stop_before_commit,
    write_data_folder,
)

SEPTEMBER, OCTOBER, NOVEMBER = (datetime(2024, month, 1) for month in (9, 10, 11))


def test_published_datasets_match_lazy_datasets(spark, awkward_dir, tmp_path):
    sources = Sources.in_folder(awkward_dir)
    reviews_before = Path(sources.reviews).read_bytes()
    assert tuple(build_all_datasets(spark, sources, str(tmp_path))) == DATASET_NAMES
    lazy_datasets = Datasets.read(spark, awkward_dir)
    for name in DATASET_NAMES:
        assert spark.table(name).dtypes == getattr(lazy_datasets, name).dtypes
        assert bag(spark.table(name)) == bag(getattr(lazy_datasets, name))
    assert Path(sources.reviews).read_bytes() == reviews_before


def test_interrupted_build_preserves_previous_inventory(spark, tmp_path):
    def build(id):
        sources = Sources.in_folder(write_data_folder(tmp_path, raw_listings=[ad(id)]))
        build_all_datasets(spark, sources, f"{tmp_path}/out")

    inventory_path = f"{tmp_path}/out/consumer_inventory"
    build(1)
    with stop_before_commit("consumer_inventory"):
        build(2)
    assert collect_sorted(spark.read.parquet(inventory_path), "vin") == [("V1",)]
    build(2)
    assert collect_sorted(spark.read.parquet(inventory_path), "vin") == [("V2",)]


def test_missing_column_fails_build_before_any_write(spark, awkward_dir, tmp_path):
    sources = Sources.in_folder(awkward_dir)
    with pytest.raises(MissingColumnsError, match="approval_status"):
        build_all_datasets(
            spark, replace(sources, reviews=sources.listings), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_rebuild_reports_vehicles_removed_by_revised_review(spark, tmp_path):
    raw_df = make_df(spark, schemas.RAW_LISTINGS, [ad(1, price=100)])
    makes = make_df(spark, schemas.MANUFACTURERS, MAKES)
    store = ReviewStore(spark, f"{tmp_path}/reviews")
    for status, review_date, change_type in [
        ("approved", SEPTEMBER, "added"),
        ("rejected", OCTOBER, "removed"),
    ]:
        store.append(
            make_df(spark, schemas.REVIEWS, [make_review(1, status, review_date)]),
            status,
        )
        changes = rebuild_inventory(
            raw_df, makes, store, f"{tmp_path}/inventory", STRICT_RULES
        )
        assert collect_sorted(changes, "vin", "change_type") == [("V1", change_type)]
    assert store.read().count() == 2


def test_batches_upsert_only_affected_vehicles_and_recover_at_any_step(spark, tmp_path):
    def open_inventory():
        makes = make_df(spark, schemas.MANUFACTURERS, MAKES)
        return IncrementalInventory(spark, str(tmp_path), makes)

    def apply_batch(batch_id, ads, reviews):
        listings = make_df(spark, schemas.RAW_LISTINGS, ads)
        open_inventory().apply(
            batch_id, listings, make_df(spark, schemas.REVIEWS, reviews)
        )

    # Listing 2 arrives before its review and 4 after; listing 5 is an older, late-arriving record.
    first_ads = [ad(1, vin="a", posting_date=OCTOBER), ad(2, vin=None), ad(3)]
    first_batch = first_ads, [make_review(4, "approved")]
    second_batch = [ad(4, price=1), ad(5, vin="a")], [
        make_review(2, "updated", vin="B")
    ]
    apply_batch("first", *first_batch)
    for table in ("flagged", "reviews", "history", "inventory"):
        with stop_before_commit(table):
            apply_batch("second", *second_batch)
    assert open_inventory().finished_deliveries() == ["first"]
    assert collect_sorted(open_inventory().inventory.read(), "vin") == [("A",), ("V3",)]
    with pytest.raises(RuntimeError, match="second was stopped"):
        apply_batch("third", [], [])

    apply_batch("second", *second_batch)
    apply_batch("first", *first_batch)
    store = open_inventory()
    assert collect_sorted(store.history.read(), "listing_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted(store.inventory.written("second"), "vin") == [("B",), ("V4",)]
    inventory_rows = collect_sorted(store.inventory.read(), "vin", "listing_id")
    assert inventory_rows == [("A", 1), ("B", 2), ("V3", 3), ("V4", 4)]


def test_incremental_refresh_rejects_rules_that_can_retract_history(spark, tmp_path):
    makes = make_df(spark, schemas.MANUFACTURERS, [])
    with pytest.raises(ValueError, match="latest_review_only"):
        IncrementalInventory(spark, str(tmp_path), makes, STRICT_RULES)


def test_cli_check_exit_code_reflects_check_results(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, raw_listings=[ad(1), ad(1)])
    assert cli.main(["check", data_dir]) == 1
    assert cli.main(["check", data_dir, "--strict"]) == 0


def test_cli_commands_print_expected_output(spark, tmp_path, capsys):
    data_dir = write_data_folder(tmp_path, raw_listings=[ad(1), ad(2, price=0)])
    expected_outputs = {
        ("list",): "consumer_inventory",
        ("query", "audit_queue", data_dir): "invalid_nonpositive",
        ("refresh", data_dir, f"{tmp_path}/refreshed"): "1 vehicles changed",
        ("stream", "repost_episodes", data_dir, f"{tmp_path}/live"): "V2",
        (
            "export-csv",
            f"{data_dir}/raw_listings.parquet",
            f"{tmp_path}/export",
        ): ".csv",
    }
    for arguments, expected in expected_outputs.items():
        assert cli.main(arguments) == 0
        assert expected in capsys.readouterr().out


def test_cli_builds_inventory_catalog_table_from_csv(spark, tmp_path, capsys):
    root = write_data_folder(tmp_path, listing_reviews=[make_review(7, "approved")])
    (tmp_path / "makes.csv").write_text("manufacturer\nKia\n")
    records = [HEADER, "7,99,v7,,kia rio,,0,,,,,,clean,,,,,,,", "too,short"]
    (tmp_path / "ads.csv").write_text("\n".join(records))
    expected_outputs = {
        f"load-csv {root}/ads.csv {root}/landing": "1 loaded, 1 rejected",
        f"load-makes {root}/makes.csv {root}/makes": "1 makes",
        f"add-reviews {root}/reviews {root}/listing_reviews.parquet": "1 decisions",
        f"build {root} {root}/out --database default --listings stored:{root}/landing/listings"
        f" --manufacturers {root}/makes --reviews stored:{root}/reviews": "listing_fact",
    }
    for command, expected in expected_outputs.items():
        assert cli.main(command.split()) == 0
        assert expected in capsys.readouterr().out
    inventory_df = spark.newSession().table("default.consumer_inventory")
    assert collect_sorted(inventory_df, "vin", "make", "record_resolution") == [
        ("V7", "Kia", "approved")
    ]


def test_cli_deduplicates_batches_by_path_and_edition_and_reports_skips(
    spark, tmp_path_factory, capsys
):
    january_path, february_path = (
        write_data_folder(
            tmp_path_factory.mktemp("month"), listing_reviews=[make_review(n, None)]
        )
        + "/listing_reviews.parquet"
        for n in (1, 2)
    )
    store_dir = str(tmp_path_factory.mktemp("store"))
    cli.main(["add-reviews", store_dir, january_path, february_path, january_path])
    skip_line, total_line = capsys.readouterr().out.splitlines()
    assert (
        skip_line.startswith(f"skipped {january_path}")
        and total_line == "2 decisions in all"
    )
    cli.main(["add-reviews", store_dir, january_path, "--edition", "second"])
    assert capsys.readouterr().out == "3 decisions in all\n"
