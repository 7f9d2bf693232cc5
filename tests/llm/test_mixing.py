import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from forecourt.llm import queries
from forecourt.llm.mixing import (
    assign_mix_positions,
    build_mixed_stream,
    compute_temperature_quotas,
    to_integer_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    make_documents,
)


def assert_within_one_block(block_sources, weights):
    """Assert that in every prefix, each source is less than one block from its weighted share."""
    counts, period = Counter(), sum(weights.values())
    for length, source in enumerate(block_sources, start=1):
        counts[source] += 1
        assert all(
            abs(counts[s] * period - length * w) < period for s, w in weights.items()
        )


def test_integer_weights_preserve_exact_ratios():
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([4000, 2000]) == [2, 1]
    assert to_integer_weights([1, 1.5, 1e-9]) == [1_000_000_000, 1_500_000_000, 1]


def test_packs_documents_into_blocks_scheduled_before_deadline(strained):
    rng = random.Random(0)
    weights = {"web": 3, "books": 5, None: 2}
    sources = rng.choices(["web", "books", None, "spam"], [6, 2, 2, 1], k=1500)
    rows = [(n, "x" * rng.randint(1, 50), source) for n, source in enumerate(sources)]
    mixed = assign_mix_positions(
        make_documents(strained, rows), weights | {"absent": 9}, block_size=100
    )
    mixed = mixed.orderBy("slot", "source_offset").collect()
    assert len(mixed) == len(rows)
    assert {(row.slot, row.in_mix) for row in mixed if row.source == "spam"} == {
        (None, False)
    }
    for source in weights:
        source_rows = [row for row in mixed if row.source == source]
        assert [r.source_offset for r in source_rows] == [
            0,
            *accumulate(len(r.text) for r in source_rows[:-1]),
        ]
        assert all(
            r.block == r.source_offset // 100 and r.release <= r.slot < r.deadline
            for r in source_rows
        )

    source_by_slot = {row.slot: row.source for row in mixed if row.in_mix}
    assert_within_one_block(list(source_by_slot.values()), weights)
    assert all(row.in_mix for row in mixed if row.source == "books")


def test_mix_order_depends_on_seed_not_partitioning(spark, strained):
    rows = [(n, f"text {n}", "ab"[n % 3 == 0]) for n in range(300)]

    def get_mix_order(session, num_partitions, seed):
        documents = make_documents(session, rows, num_partitions)
        mixed = assign_mix_positions(
            documents, {"a": 0.25, "b": 0.75}, 80, 1, lit(1), seed
        )
        return [row.doc_id for row in mixed.filter("in_mix").orderBy("slot").collect()]

    baseline = get_mix_order(spark, 1, seed=0)
    assert (
        baseline
        == get_mix_order(strained, 7, seed=0)
        != get_mix_order(spark, 1, seed=1)
    )
    assert Counter(rows[n][2] for n in baseline) == {"a": 20, "b": 60}


def test_downsamples_only_sources_above_mean_size(spark):
    sizes = {"huge": 36, "b": 4, "c": 3, "d": 1, "e": 1}
    documents = make_documents(
        spark, [(n, "x" * 10, s) for s in sizes for n in range(sizes[s])]
    )
    quotas = compute_temperature_quotas(documents, block_size=10)
    assert quotas == sizes | {"huge": 18}
    sources = [
        row.source
        for row in build_mixed_stream(documents, quotas, 27, block_size=10).collect()
    ]
    assert Counter(sources) == quotas
    assert_within_one_block(sources, quotas)


def test_mixed_stream_matches_assigned_positions(strained):
    rows = [(n % 90, "x" * (n % 45), "ab"[n % 3 == 0]) for n in range(300)]
    documents = make_documents(strained, rows)
    weights = {"a": 1, "b": 2}
    mixed = assign_mix_positions(documents, weights, 40, block_size=50, seed=3).filter(
        "in_mix"
    )
    expected = (
        mixed.orderBy("slot", "source_offset").select(documents.columns).collect()
    )
    assert 0 < len(expected) < len(rows)
    assert (
        build_mixed_stream(documents, weights, 40, block_size=50, seed=3).collect()
        == expected
    )


def test_mixed_stream_preserves_nearly_identical_rows(spark):
    documents = spark.range(32).selectExpr(
        "7 AS doc_id",
        "if(id & 1 = 0, '', NULL) AS text",
        "'a' AS source",
        "timestamp_micros(id & 2) AS seen",
        "timestamp_micros(id & 4)::timestamp_ntz AS fetched",
        "map('tag', id & 8) AS key",
    )
    columns = "text", "seen", "fetched", "key.tag"
    assert collect_multiset(
        build_mixed_stream(documents, {"a": 1}), *columns
    ) == collect_multiset(documents, *columns)


def test_handles_edge_case_rows(odd_documents):
    weights = {"a": 1, "b": 1, None: 1}
    mixed = assign_mix_positions(odd_documents, weights)
    assert len(
        collect_multiset(mixed.dropna(subset="slot"), "slot", "source_offset")
    ) == len(EDGE_CASE_ROWS)
    added_columns = ["source_offset", "block", "release", "deadline", "slot", "in_mix"]
    assert_input_columns_preserved(mixed, odd_documents, added_columns)
    assert collect_multiset(
        build_mixed_stream(odd_documents, weights, slots=1000), "*"
    ) == collect_multiset(odd_documents, "*")


def test_handles_empty_input(no_documents):
    assert (
        assign_mix_positions(
            no_documents, compute_temperature_quotas(no_documents)
        ).count()
        == 0
    )
    assert build_mixed_stream(no_documents, {}).count() == 0


def test_query_applies_per_source_quotas(spark, sample_dir, sample_documents):
    mixed = queries.source_mixture(spark, sample_dir).collect()
    quotas = compute_temperature_quotas(sample_documents)
    assert len(mixed) == sample_documents.count()
    assert all(row.in_mix == (row.block < quotas[row.source]) for row in mixed)
    assert sum(row.in_mix for row in mixed) == pytest.approx(0.9 * len(mixed), rel=0.1)
