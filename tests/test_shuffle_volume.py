"""Tests that the delivery steps avoid shuffling most rows. All test data is synthetic."""

import pytest

from forecourt import Rules, schemas
from forecourt.functions.sql import with_sql_columns
from forecourt.operators import checks, cleaning
from forecourt.plans import build
from forecourt.scale import sieve, splits
from forecourt.sources.scratch import materialize
from forecourt.sources.stored import StoredTable
from tests.builders import (
    ad,
    bag,
    columns,
    make_datasets,
    make_df,
    collect_sorted,
    create_isolated_session,
)

ROWS = 30_000
TEXT_BYTES = 512
# High-entropy text that is unique per row, so shuffle compression has little effect.
TEXT = " || ".join(f"sha2(concat(id, '/{part}'), 512)" for part in range(4))


@pytest.fixture(scope="module")
def session(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return create_isolated_session(spark, settings)


def generate_table(session, schema, num_rows=ROWS, **column_exprs):
    select_exprs = (
        f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return materialize(session.range(num_rows).selectExpr(*select_exprs))


def measure_shuffle_bytes(df):
    def sum_bytes_written(node):
        metrics = node.metrics()
        children = node.children()
        node_bytes = (
            metrics.apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_bytes_written(children.apply(i)) for i in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum_bytes_written(plan)


def test_deduplication_does_not_shuffle_unique_listings(session):
    id_expr = f"if(id = 500, NULL, id % {ROWS - 100})"
    raw_df = generate_table(
        session, schemas.RAW_LISTINGS, id=id_expr, price="id", description=TEXT
    )
    latest_df = cleaning.latest_load_per_listing(raw_df)
    assert measure_shuffle_bytes(latest_df) < ROWS * TEXT_BYTES / 10
    assert collect_sorted(latest_df, "price") == [
        (price,) for price in range(100, ROWS) if price != 500
    ]


def test_large_upsert_does_not_shuffle_stored_table(session, tmp_path):
    schema = schemas.schema(key=schemas.LONG, version=schemas.INT, text=schemas.TEXT)
    table = StoredTable(session, str(tmp_path), schema, ["key"])
    table.replace(
        generate_table(
            session, schema, 6 * ROWS, key="nullif(id, 0)", version=1, text=TEXT
        )
    )
    updates_df = generate_table(
        session, schema, key="nullif(id, 0)", version=2, text=TEXT
    )
    assert measure_shuffle_bytes(table.lookup(updates_df)) < 2 * ROWS * TEXT_BYTES
    table.upsert(updates_df, clear=columns(session, key=[ROWS]))
    assert measure_shuffle_bytes(table.read()) < 3 * ROWS * TEXT_BYTES
    assert collect_sorted(table.read().groupBy("version").count()) == [
        (1, 5 * ROWS - 1),
        (2, ROWS),
    ]
    assert bag(table.lookup(updates_df), "key", "version") == bag(
        updates_df, "key", "version"
    )


@pytest.mark.parametrize("compare", [checks.check_latest, build.inventory_with_changes])
def test_comparison_does_not_shuffle_full_rows_for_unchanged_vehicles(session, compare):
    old_df = generate_table(
        session, schemas.ACCEPTED_LISTING, vin="id", listing_id="id", model=TEXT
    )
    new_df = with_sql_columns(old_df, mileage="if(listing_id < 100, 5L, NULL)")
    assert measure_shuffle_bytes(compare(old_df, new_df)) < ROWS * TEXT_BYTES / 2


@pytest.mark.parametrize("words", [1, 64, sieve.WORDS])
def test_prefilter_keeps_all_rows_and_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = columns(spark, key=[None, *range(2000)] * 2)
    lookup_keys = [None, *range(0, 2000, 4)]
    keys_df = columns(spark, key=lookup_keys).selectExpr("int(key) AS key")
    candidates, non_candidates = map(bag, sieve.prefilter_by_keys(df, keys_df, ["key"]))
    assert candidates + non_candidates == bag(df) and not candidates & non_candidates
    assert all(candidates[(key,)] == 2 for key in lookup_keys)


@pytest.mark.parametrize(("undated_first", "stale"), [(False, "B"), (True, "A")])
def test_check_latest_handles_ties_and_null_dates(spark, undated_first, stale):
    history = [ad(id, price=price) for id in range(20) for price in (9000, 9500)]
    inventory = [ad(id, price=9000 if id < 10 else 9500) for id in range(20)]
    dated = [ad(30, vin="a"), ad(31, vin="b")]
    undated = [ad(32, vin="a", posting_date=None), ad(33, vin="b", posting_date=None)]
    tables = ([*history, *dated, *undated], [*inventory, dated[0], undated[1]])
    fact_dfs = (make_datasets(spark, listings).listing_fact for listings in tables)
    violations_df = checks.check_latest(
        *fact_dfs, Rules(null_dates_first=undated_first)
    )
    assert collect_sorted(violations_df) == [
        (stale,),
        *((f"V{id}",) for id in range(10)),
    ]


def test_change_detection_compares_values_rather_than_hashes(spark):
    common_rows = [("nan", float("nan")), ("null", None), (None, 1.0), ("twice", 1.0)]
    old_rows = [
        *common_rows,
        ("zero", 0.0),
        ("moved", None),
        ("gone", 1.0),
        ("twice", 1.0),
    ]
    new_rows = [*common_rows, ("zero", -0.0), ("moved", 1.0), ("come", 1.0)]
    snapshots = (
        make_df(
            spark,
            schemas.ACCEPTED_LISTING,
            ({"vin": vin, "latitude": lat} for vin, lat in rows),
        )
        for rows in (old_rows, new_rows)
    )
    assert collect_sorted(
        build.inventory_with_changes(*snapshots), "change_type", "vin"
    ) == [
        ("added", None),
        ("added", "come"),
        ("changed", "moved"),
        ("removed", None),
        ("removed", "gone"),
        *(("unchanged", vin) for vin in ("nan", "null", "twice", "twice", "zero")),
    ]


@pytest.mark.parametrize(
    ("own", "inside"), [("1g", splits.MAX_SPLIT_BYTES), ("1m", 1 << 20)]
)
def test_small_splits_caps_split_size_and_restores_config_on_error(spark, own, inside):
    session = create_isolated_session(spark, {splits.SPLIT_SIZE_SETTING: own})
    with pytest.raises(OSError), splits.small_splits(session):
        assert session.conf.get(splits.SPLIT_SIZE_SETTING) == str(inside)
        raise OSError("no room")
    assert session.conf.get(splits.SPLIT_SIZE_SETTING) == own
