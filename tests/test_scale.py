"""Tests that the skew-handling utilities match brute-force results and distribute the work."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest

from forecourt.functions.sql import aliased_columns
from forecourt.scale import ordered
from forecourt.scale.components import connected_components
from forecourt.scale.hot_keys import (
    ROWS_PER_SLICE_SETTING,
    skew_safe_left_join,
    split_hot_groups,
)
from forecourt.scale.joins import skew_safe_join, cross_join_options
from forecourt.scale.nearby import count_within_time_window
from forecourt.scale.ordered import (
    ROW_NUMBER,
    Running,
    Shift,
    Total,
    with_window_measures,
)
from forecourt.scale.quantiles import describe_by_group
from forecourt.sources import scratch
from tests.builders import (
    bag,
    columns,
    collect_sorted,
    get_query_plan,
    create_isolated_session,
)


def generate_skewed_keys(rng: Random, count: int) -> list:
    return [rng.choice(["hot", None, f"k{rng.randrange(80)}"]) for _ in range(count)]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slice_rows", [64, 150, 10_000])
def test_sliced_windows_match_brute_force(spark, slice_rows, descending):
    rng = Random(1)
    keys = generate_skewed_keys(rng, 2000)
    times = [None, *rng.sample(range(10**6), len(keys) - 1)]
    values = [rng.choice([None, rng.randrange(-50, 500)]) for _ in keys]
    session = create_isolated_session(spark, {ROWS_PER_SLICE_SETTING: slice_rows})
    result = with_window_measures(
        columns(session, key=keys, time=times, value=values),
        ["key"],
        ["time"],
        descending,
        number=ROW_NUMBER,
        behind=Shift("value", -3),
        ahead=Shift("value", 2),
        **{
            f"running_{agg}": Running(agg, "value")
            for agg in ("sum", "min", "max", "first")
        },
        total=Total("value"),
    )

    groups = defaultdict(list)
    rows = sorted(
        zip(keys, times, values), key=lambda row: row[1] or -1, reverse=descending
    )
    for row in rows:
        groups[row[0]].append(row)
    expected = Counter()
    for group in groups.values():
        value_by_index = dict(enumerate(row[2] for row in group))
        non_null_values = [
            value for value in value_by_index.values() if value is not None
        ]
        for index, row in enumerate(group):
            frame = [
                frame_row[2]
                for frame_row in group[: index + 1]
                if frame_row[2] is not None
            ]
            running = (
                (sum(frame), min(frame), max(frame), frame[0]) if frame else (None,) * 4
            )
            total = sum(non_null_values) if non_null_values else None
            expected[
                (
                    *row,
                    index + 1,
                    value_by_index.get(index - 3),
                    value_by_index.get(index + 2),
                    *running,
                    total,
                )
            ] += 1
    assert bag(result) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_duplicate_rows_in_one_group_are_distributed_across_partitions(spark, keys):
    settings = {
        ROWS_PER_SLICE_SETTING: 500,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    duplicates_df = (
        create_isolated_session(spark, settings)
        .range(20_000)
        .selectExpr("'hot' AS key", "0 AS time")
    )
    numbered_df = with_window_measures(duplicates_df, keys, ["time"], number=ROW_NUMBER)
    row_numbers, partition_ids = zip(
        *collect_sorted(numbered_df.selectExpr("number", "spark_partition_id()"))
    )
    assert row_numbers == tuple(range(1, 20_001))
    assert max(Counter(partition_ids).values()) < 4000
    assert "AS _points" not in get_query_plan(
        numbered_df
    ), "the cut points would be copied into every row"


def test_only_hot_groups_are_split_off(strained):
    df = columns(strained, key=generate_skewed_keys(Random(2), 900))
    regular_df, hot_df = split_hot_groups(df, ["key"])
    assert set(bag(hot_df)) == {("hot",), (None,)}
    assert bag(regular_df) + bag(hot_df) == bag(df)


def test_left_join_uses_inner_join_for_right_side_hot_keys(strained):
    left_keys = generate_skewed_keys(Random(6), 60)
    right_keys = generate_skewed_keys(Random(7), 300)
    joined_df = skew_safe_left_join(
        columns(strained, key=left_keys),
        columns(strained, key=right_keys, at=list(range(300))),
        ["key"],
    )
    matches = defaultdict(list)
    for index, key in enumerate(right_keys):
        matches[key] += [index] if key else []
    assert bag(joined_df) == Counter(
        (key, index) for key in left_keys for index in matches[key] or [None]
    )
    assert "Inner" in get_query_plan(joined_df)


def test_time_window_counts_match_brute_force(strained):
    rng = Random(3)
    keys = generate_skewed_keys(rng, 600)
    times = [datetime(2024, 3, 8) + timedelta(hours=rng.randrange(99)) for _ in keys]
    df = columns(strained, key=keys, time=times)
    counts_df = count_within_time_window(df, "time", 5, n=["key"])
    rows = list(zip(keys, times))
    assert bag(counts_df) == Counter(
        (
            key,
            time,
            sum(k == key and abs(t - time) <= timedelta(hours=5) for k, t in rows),
        )
        for key, time in rows
    )


def test_quantiles_match_numpy(strained):
    rng = Random(4)
    keys = generate_skewed_keys(rng, 3000)
    values = [rng.choice([None, 7, rng.randrange(-999, 10**10)]) for _ in keys]
    quantiles = {"p0": 0, "p50": 0.5, "p999": 0.999, "p100": 1}
    df = columns(strained, key=keys, value=values)
    group_stats = describe_by_group(df, ["key"], "value", quantiles).collect()
    assert {row.key: row.row_count for row in group_stats} == Counter(keys)
    for row in group_stats:
        non_null_values = [
            value
            for key, value in zip(keys, values)
            if key == row.key and value is not None
        ]
        expected = (
            list(np.quantile(non_null_values, list(quantiles.values())))
            if non_null_values
            else [None] * 4
        )
        assert [row[name] for name in quantiles] == pytest.approx(expected, rel=1e-12)


def test_skew_safe_join_allows_aqe_skew_split_between_aggregations(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 32,
    }
    ids_df = create_isolated_session(spark, settings).range(0, 90_000, numPartitions=8)
    df = ids_df.selectExpr("id", "if(id % 3 = 0, NULL, id % 500) AS key")
    min_ids_df = df.groupBy("key").agg(*aliased_columns(lowest="min(id)"))
    spread_df = (
        skew_safe_join(df, min_ids_df, ["key"])
        .groupBy("key")
        .agg(*aliased_columns(spread="max(id - lowest)"))
    )
    assert dict(spread_df.collect())[None] == 89_997
    assert "skew=true" in get_query_plan(spread_df)


@pytest.mark.parametrize("max_inline", [3, 2])
def test_cross_join_options_returns_all_pairs_when_inlined_or_sharded(
    spark, max_inline
):
    cars_df = columns(spark, car=["a", "b", "b", None])
    options_df = columns(spark, term=[12, 24, 24])
    joined_df = cross_join_options(cars_df, options_df, "car", max_inline)
    assert bag(joined_df, "car", "term") == Counter(
        product(["a", "b", "b", None], [12, 24, 24])
    )
    assert ("SortMergeJoin" in get_query_plan(joined_df)) == (max_inline == 2)


def test_connected_components_are_found_across_partitions(spark):
    rng = Random(5)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(-1, node) for node in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        (9999, 9999),
        (2**62, -(2**62)),
        *chain_edges[:5],
    ]
    expected_by_node: dict[int, frozenset] = {}
    for a, b in edges:
        merged = expected_by_node.get(a, frozenset([a])) | expected_by_node.get(
            b, frozenset([b])
        )
        expected_by_node.update(dict.fromkeys(merged, merged))

    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    }
    session = create_isolated_session(spark, settings)
    nodes_by_component = defaultdict(list)
    src_nodes, dst_nodes = map(list, zip(*edges))
    for node, component in collect_sorted(
        connected_components(columns(session, a=src_nodes, b=dst_nodes))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, set(expected_by_node.values()))
    )


def test_only_hot_groups_are_rewritten_for_materialized_input(strained, monkeypatch):
    df = scratch.materialize(
        strained.range(600).selectExpr("greatest(id, 199) AS key", "id")
    )
    materialized_counts = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda intermediate_df: materialized_counts.append(intermediate_df.count())
        or scratch.materialize(intermediate_df),
    )
    numbered_df = with_window_measures(df, ["key"], ["id"], number=ROW_NUMBER)
    assert collect_sorted(numbered_df, "id", "number") == [
        (n, n + 1 if n < 200 else 1) for n in range(600)
    ]
    assert max(materialized_counts) == 200
