"""Tests for source scans, stored tables, scratch space and the review store."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from forecourt import schemas
from forecourt.queries import catalog
from forecourt.sources import files, lookup, scratch, stored
from forecourt.sources.review_store import ReviewStore
from forecourt.sources.stored import StoredTable
from forecourt.sources.tables import MissingColumnsError, scan
from forecourt.sources.upserts import upsert_latest
from tests.builders import (
    ad,
    columns,
    make_review,
    make_df,
    collect_sorted,
    create_isolated_session,
    stop_before_commit,
    write_data_folder,
)

KEY_VALUE_SCHEMA = schemas.schema(key=schemas.TEXT, value=schemas.LONG)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/pairs", KEY_VALUE_SCHEMA, ["key"])


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
    )


def test_labelled_write_is_idempotent(table, pairs):
    assert collect_sorted(table.read()) == []
    for label in ("2024/01.a", "2024/01.a", "next"):
        table.append(pairs(("a", 1)), label)
    assert collect_sorted(table.read()) == [("a", 1), ("a", 1)]
    assert table.labels() == ["2024/01.a", "next"]


def test_interrupted_replace_preserves_existing_data(table, pairs):
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    with stop_before_commit("pairs"):
        table.replace(pairs(("b", 2)))
    assert collect_sorted(table.read()) == [("a", 1)]
    table.replace(pairs(("c", 3)))
    assert collect_sorted(table.read()) == [("c", 3)]
    assert collect_sorted(snapshot_df) == [("a", 1)]


def test_upsert_replaces_or_deletes_all_rows_for_key(table, pairs):
    initial_rows = [(None, 0), ("a", 1), ("a", 2), ("b", 3), ("c", 4)]
    table.replace(pairs(*initial_rows))
    table.upsert(pairs(("a", 5), (None, 6)), "first", clear=pairs(("a", 0), ("b", 0)))
    assert collect_sorted(table.read()) == [(None, 6), ("a", 5), ("c", 4)]
    table.upsert(pairs(("b", 7), ("b", 8)), "second")
    assert collect_sorted(table.read()) == [
        (None, 6),
        ("a", 5),
        ("b", 7),
        ("b", 8),
        ("c", 4),
    ]
    assert collect_sorted(table.read(before="first")) == initial_rows
    assert collect_sorted(table.written("first")) == [(None, 6), ("a", 5)]


def test_rows_appended_after_upsert_remain_visible(table, pairs):
    table.append(pairs(("a", 1)))
    table.upsert(pairs(("a", 2)))
    table.append(pairs(("a", 3)))
    assert collect_sorted(table.read()) == [("a", 2), ("a", 3)]


def test_compaction_writes_plain_parquet_and_preserves_labels(spark, table, pairs):
    for value in range(3):
        table.upsert(pairs(("a", value), (str(value), 0)), f"batch-{value}")
    table.compact()
    (folder,) = table.current_folders()
    compacted_df = spark.read.parquet(folder)
    assert collect_sorted(compacted_df, *KEY_VALUE_SCHEMA.names) == [
        ("0", 0),
        ("1", 0),
        ("2", 0),
        ("a", 2),
    ]
    assert len(table.superseded_folders()) == 3
    table.upsert(pairs(("a", -1)), "batch-0")
    assert table.current_folders() == [folder]


def test_merged_upserts_preserve_updates_and_deletes(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "FOLDERS_PER_MERGE", 2)
    table.replace(pairs(*((key, 0) for key in "abcdef")))
    (base_folder,) = table.current_folders()
    for value, key in enumerate("bcdez", start=1):
        table.upsert(pairs(("a", value)), key, clear=pairs((key, 0)))
    assert collect_sorted(table.read()) == [("a", 5), ("f", 0)]
    assert collect_sorted(table.read(before="e")) == [("a", 3), ("e", 0), ("f", 0)]
    assert collect_sorted(table.lookup(pairs(("a", 0), ("b", 0)), before="c")) == [
        ("a", 1)
    ]
    assert table.labels() == list("bcdez")
    assert len(table.current_folders()) == 3 and base_folder in table.current_folders()


def test_many_appends_are_compacted_into_few_folders(spark, tmp_path):
    id_table = StoredTable(spark, str(tmp_path), schemas.schema(id=schemas.LONG))
    for i in range(100):
        id_table.append(spark.range(i, i + 1, numPartitions=1))
    assert len(id_table.current_folders()) == 1 + 4 + 4
    assert collect_sorted(id_table.read()) == [(i,) for i in range(100)]


def test_lookup_reads_only_pages_for_matching_bucket(spark, tmp_path):
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    table = StoredTable(session, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        session.range(400_000, numPartitions=1).selectExpr("string(id) key", "id value")
    )
    result = table.lookup(columns(session, key=["123"]))
    assert result.collect() == [("123", 123)]
    scan_node = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan_node.metrics().apply("numOutputRows").value() <= 20_000


def test_lookup_finds_all_keys_when_pushdown_limit_is_exceeded(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PUSHED_RANGES", 4)
    df = spark.range(2000).selectExpr("nullif(string(id), '0') AS key", "id AS value")
    table.append(df)
    assert collect_sorted(table.lookup(df.filter("value < 300"))) == collect_sorted(
        df.filter("value < 300")
    )


def test_concurrent_appends_with_same_label_are_applied_once(table, pairs, monkeypatch):
    commit_barrier = Barrier(2, timeout=120)
    original_create_marker = files.create_marker

    def create_marker_after_barrier(*args):
        commit_barrier.wait()
        original_create_marker(*args)

    monkeypatch.setattr(files, "create_marker", create_marker_after_barrier)
    with ThreadPoolExecutor() as pool:
        list(pool.map(table.append, [pairs(("a", 1))] * 2, ["monday"] * 2))
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.written("monday"))
        == [("a", 1)]
    )


def test_upsert_latest_writes_only_new_keys_and_newer_rows(table, pairs):
    upsert_latest(table, pairs(("a", 5), ("b", 5), ("c", 5)), ["value"], "first")
    updates_df = pairs(("a", 4), ("b", 5), ("c", 6), ("c", 1), ("d", None))
    upsert_latest(table, updates_df, ["value"], "second")
    assert collect_sorted(table.written("second")) == [("c", 6), ("d", None)]
    assert collect_sorted(table.read()) == [("a", 5), ("b", 5), ("c", 6), ("d", None)]


def test_scratch_scope_cleans_up_only_its_own_folders(spark, pairs):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent.parent

    outer_dir = get_scratch_dir(scratch.materialize(pairs(("a", 1))))
    with scratch.scratch_scope():
        scoped_dir = get_scratch_dir(scratch.materialize(pairs(("a", 1))))
        assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_scan_ignores_extra_columns_and_raises_on_missing_columns(spark, tmp_path):
    raw_df = make_df(spark, schemas.RAW_LISTINGS, [ad(1)])
    variants = {
        "wider": raw_df.selectExpr("'x' AS url", "*"),
        "narrower": raw_df.drop("vin"),
    }
    for name, df in variants.items():
        df.write.parquet(f"{tmp_path}/{name}")
        df.createOrReplaceTempView(name)
    for prefix in (f"{tmp_path}/", "table:"):
        scanned_df = scan(spark, f"{prefix}wider", schemas.RAW_LISTINGS)
        assert collect_sorted(scanned_df) == collect_sorted(raw_df)
        with pytest.raises(MissingColumnsError, match="vin"):
            scan(spark, f"{prefix}narrower", schemas.RAW_LISTINGS)


def test_review_store_keeps_all_rows_and_appends_idempotently(spark, tmp_path):
    store = ReviewStore(spark, f"{tmp_path}/reviews").create()
    assert store.read().schema == schemas.REVIEWS and store.read().isEmpty()
    reviews_df = make_df(
        spark, schemas.REVIEWS, [make_review(1, None), *[make_review(None, " Odd")] * 2]
    )
    with stop_before_commit("reviews"):
        store.append(reviews_df, "monday")
    store.append(reviews_df, "monday")
    store.append(reviews_df, "monday")

    store = ReviewStore(spark, f"{tmp_path}/reviews").create()
    store.append(columns(spark, listing_id=[2]), "tuesday")
    statuses = collect_sorted(store.read(), "listing_id", "approval_status")
    assert statuses == [(None, " Odd"), (None, " Odd"), (1, "pending"), (2, "pending")]
    with pytest.raises(ValueError, match="aproval"):
        store.append(columns(spark, aproval=["approved"]), "wednesday")


def test_load_manufacturers_keeps_names_verbatim_and_overwrites(spark, tmp_path):
    csv_path = tmp_path / "makes.csv"
    lines = ["manufacturer", "Škoda", "Haul ", '"A, ""B"""', "#1", " ", "Kia", "Kia"]
    csv_path.write_bytes("\r\n".join(lines).encode())
    for _ in range(2):
        manufacturers_df = lookup.load_manufacturers(
            spark, str(csv_path), f"{tmp_path}/makes"
        )
    names = [name for (name,) in collect_sorted(manufacturers_df)]
    assert names == [" ", "#1", 'A, "B"', "Haul ", "Kia", "Kia", "Škoda"]


@pytest.mark.parametrize(
    "name",
    [
        *(
            "consumer_inventory",
            "quarantine_rejected",
            "export_csv_parts",
            "rebuild_after_reviews",
        ),
        *(
            "incremental_inventory_refresh",
            "merge_listing_delivery",
            "deliver_csv_to_inventory",
        ),
        *(name for name in catalog() if name.startswith("stream_")),
    ],
)
def test_publishing_and_streaming_jobs_raise_on_missing_column(spark, tmp_path, name):
    data_dir = write_data_folder(tmp_path)
    raw_path = tmp_path / "raw_listings.parquet"
    pq.write_table(pq.read_table(raw_path).drop_columns("title_status"), raw_path)
    with pytest.raises(MissingColumnsError, match="lacks the columns title_status$"):
        catalog()[name](spark, data_dir)


def test_materialize_and_clean_up_keeps_result_and_deletes_intermediates(spark, pairs):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.materialize(pairs(("a", 1), ("a", 2))))
        return intermediate_dfs[0].groupBy("key").count()

    assert collect_sorted(scratch.materialize_and_clean_up(spark, build)) == [("a", 2)]
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
