import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.llm import queries
from forecourt.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    make_documents,
)


def validate_and_get_shard_sizes(sharded_df, group_col="text"):
    """Assert slots are contiguous and no group spans shards; return sorted shard sizes in bytes."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in sharded_df.collect():
        assert row["size"] == len((row.text or "").encode()) + 8
        shard_sizes[row.shard] += row["size"]
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_col] or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(shard_sizes.values())


def test_largest_differencing_outperforms_greedy_partitioning():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(largest_differencing(sizes, [0, 0]), sizes)) == [14, 16]
    assert sorted(np.bincount(largest_differencing(sizes, [0, 0, 0]), sizes)) == [
        8,
        11,
        11,
    ]
    assert list(largest_differencing([5, 3], [5, 0, 2])) == [1, 2]


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=60), st.integers(1, 9))
def test_shard_imbalance_is_bounded_by_largest_group(sizes, num_shards):
    shard_sizes = np.bincount(
        largest_differencing(sizes, [0] * num_shards), sizes, minlength=num_shards
    )
    assert len(shard_sizes) == num_shards and np.ptp(shard_sizes) <= max(sizes)


@pytest.mark.parametrize("copies", [400, 2000])
def test_balances_shards_across_batches_with_skewed_group(strained, copies):
    rng = random.Random(1)
    texts = [f"{n} " + "x" * int(rng.lognormvariate(5, 1)) for n in range(4000)] + [
        "y" * 292
    ] * copies
    sharded_df = assign_shards(
        make_documents(strained, enumerate(texts)), 6, groups_per_batch=200
    )
    shard_sizes = validate_and_get_shard_sizes(sharded_df)
    if 300 * copies > sum(shard_sizes) / 6:
        assert shard_sizes.pop() == 300 * copies
    assert shard_sizes[-1] - shard_sizes[0] <= 16


def test_groups_by_custom_key_and_partitions_output_by_shard(spark, tmp_path):
    documents = make_documents(
        spark, [(n, "x" * n, f"site {n % 9}") for n in range(90)]
    )
    write_shards(assign_shards(documents, 3, col("source")), str(tmp_path / "shards"))
    assert (
        len(
            validate_and_get_shard_sizes(
                spark.read.parquet(str(tmp_path / "shards")), "source"
            )
        )
        == 3
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_handles_edge_case_rows_and_more_shards_than_groups(odd_documents):
    sharded_df = assign_shards(odd_documents, 24)
    assert len(
        validate_and_get_shard_sizes(sharded_df)
    ) == 9 and sharded_df.count() == len(EDGE_CASE_ROWS)
    assert_input_columns_preserved(sharded_df, odd_documents, ["size", "shard", "slot"])


def test_handles_empty_input(no_documents):
    assert assign_shards(no_documents, 4).count() == 0


def test_query_balances_24_shards(spark, sample_dir, sample_documents):
    sharded_df = queries.balanced_shards(spark, sample_dir).join(
        sample_documents, "doc_id"
    )
    shard_sizes = validate_and_get_shard_sizes(sharded_df)
    assert (
        len(shard_sizes) == 24
        and shard_sizes[-1] - shard_sizes[0] < 0.001 * shard_sizes[0]
    )
    assert all(
        zlib.crc32(text.encode()) == crc
        for text, crc in collect_multiset(sharded_df, "text", "text_crc32")
    )
