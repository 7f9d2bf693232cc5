from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from forecourt.llm import queries
from forecourt.llm.exact_dedup import (
    Snapshot,
    ingest_batch,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from forecourt.llm.fuse_filter import FuseFilter
from tests.compare import assert_same_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_multiset,
    make_documents,
    run_sql,
)


def random_keys(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 11, 100, 12_345])
def test_fuse_filter_has_no_false_negatives(count):
    for keys in random_keys(1, count), np.arange(count), np.arange(count) // 2:
        assert FuseFilter.build(keys).may_contain(keys).all()


def test_fuse_filter_bits_per_key_and_false_positive_rate():
    fuse_filter = FuseFilter.build(random_keys(1, 100_000))
    assert fuse_filter.cells.nbytes * 8 < 10 * 100_000
    assert fuse_filter.may_contain(random_keys(2, 500_000)).mean() == pytest.approx(
        1 / 256, rel=0.1
    )


@pytest.mark.parametrize("deliveries", [1, 3])
def test_dedup_ignores_only_ascii_case_and_keeps_max_id(strained, deliveries):
    texts = ["Ab c", "aB C", "ab  c", "ab c", "É", "é", "ab c "]
    rows = [*enumerate(texts), *((n, "a third of all rows") for n in range(10, 60))]
    result_df = find_exact_duplicates(make_documents(strained, rows), deliveries)
    expected = [
        (0, 3, 3),
        (1, 3, 3),
        (2, 2, 1),
        (3, 3, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]
    expected += [(n, 59, 50) for n in range(10, 60)]
    assert collect_multiset(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter((*row, row[0] == row[1]) for row in expected)


def test_ingest_batch_returns_only_new_texts_with_few_filter_false_positives(
    spark, tmp_path
):
    first_batch = make_documents(spark, [(n, f"text {n}") for n in range(3000)])
    second_batch = make_documents(
        spark, [(10_000 + n, f"TEXT {n // 2}") for n in range(5800, 12_000)]
    )
    existing = Snapshot.write(first_batch, str(tmp_path / "first"), keys_per_filter=500)
    new_df = ingest_batch(
        second_batch, str(tmp_path / "second"), [Snapshot(spark, existing.path)]
    )
    assert collect_multiset(new_df, "doc_id") == Counter(
        (10_000 + n,) for n in range(6001, 12_000, 2)
    )
    assert (
        100 < existing.screen(Snapshot(spark, str(tmp_path / "second"))).count() < 130
    )


@pytest.mark.parametrize("keys_per_filter", [150, 1000])
def test_large_batch_probes_are_spread_across_tasks_with_few_filters(
    strained, tmp_path, keys_per_filter
):
    def write_snapshot(count):
        documents = make_documents(strained, [(n, f"text {n}") for n in range(count)])
        return Snapshot.write(documents, str(tmp_path / str(count)), keys_per_filter)

    existing = write_snapshot(200)
    incoming = write_snapshot(5000)
    candidates_df = existing.screen(incoming, keys_per_probe=100).withColumn(
        "task", spark_partition_id()
    )
    keys, partition_ids = zip(*candidates_df.collect())
    assert sorted(keys) == sorted(
        row.key for row in existing.screen(incoming).collect()
    )
    assert len(keys) >= 200 and max(Counter(partition_ids).values()) < 0.6 * len(keys)


def test_hash_collision_is_not_treated_as_duplicate(spark, tmp_path):
    class CollidingSnapshot(Snapshot):
        texts = property(
            lambda self: Snapshot.texts.fget(self).withColumn("text", lit(b"other"))
        )

    existing = Snapshot.write(
        make_documents(spark, [(1, "text")]), str(tmp_path / "known")
    )
    assert existing.holds(existing).count() == 1
    assert existing.holds(CollidingSnapshot(spark, existing.path)).count() == 0


def test_handles_edge_case_rows(odd_documents):
    result_df = find_exact_duplicates(odd_documents)
    assert_same_table(
        result_df, run_sql(queries.EXACT_DUPLICATES_SQL, documents=odd_documents)
    )
    deduped_df = drop_exact_duplicates(odd_documents)
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (n,) for n in (2, 3, 4, 5, 5, None, -7, 2**62, 8)
    )
    assert_input_columns_preserved(deduped_df, odd_documents, [])


def test_handles_empty_input(no_documents):
    assert find_exact_duplicates(no_documents).count() == 0


def test_query_matches_reference_sql(spark, sample_dir, sample_documents):
    expected = run_sql(queries.EXACT_DUPLICATES_SQL, documents=sample_documents)
    assert_same_table(queries.exact_duplicates(spark, sample_dir), expected)
