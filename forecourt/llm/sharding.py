"""Size-balanced sharding with the Karmarkar-Karp differencing method, keeping each group intact.

Each group starts as a partial partition with that group in a single shard. The two partial
partitions with the largest spread (max load minus min load) are repeatedly merged, pairing the most
loaded shard of one with the least loaded shard of the other, until only one remains.

Spark runs this on many batches of groups in parallel, one size tier at a time, largest first. Each
batch includes its share of the current shard loads as an extra partial partition, so small groups
offset the imbalance left by large ones. Only the per-shard totals are carried between tiers.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, struct, to_json, xxhash64

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.llm.rows import (
    digest,
    temp_column_names,
    text_or_empty,
    with_cumulative_offset,
)
from forecourt.scale.joins import union_all
from forecourt.sources.scratch import materialize_and_clean_up, materialize

ROW_OVERHEAD_BYTES = 8
GROUPS_PER_BATCH = 16_384
# Groups whose sizes are within a factor of 2 ** 4 balance each other in any full batch.
OCTAVES_PER_TIER = 4


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    group: Column | None = None,
    groups_per_batch: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Add `size` (text bytes plus 8), `shard` and `slot` (0-based position in the shard) columns.

    Rows with the same `group` value go to the same shard. By default, rows are grouped by text,
    treating null as empty. A group larger than the average shard size gets its own shard, and some
    shards stay empty if there are fewer groups than shards. All rows are returned, and duplicate
    rows get distinct slots.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, join_key_col = temp_column_names(documents, "key", "other")
    group_value = (
        text_or_empty() if group is None else to_json(struct(group.alias("group")))
    )
    size = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    sized = documents.withColumns({key_col: digest(group_value), "size": size}).drop(
        "shard"
    )

    groups = sized.groupBy(col(key_col).alias("key")).agg(
        *aliased_columns(size="sum(size)")
    )
    assignments = materialize_and_clean_up(
        documents.sparkSession,
        lambda: _place(materialize(groups), num_shards, groups_per_batch),
    )
    sharded = sized.join(
        assignments.selectExpr(f"key AS {join_key_col}", "shard"),
        col(key_col) == col(join_key_col),
    )
    sort_key = xxhash64("doc_id", key_col)
    return with_cumulative_offset(sharded, "slot", col("shard"), sort_key, lit(1)).drop(
        key_col, join_key_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet under `path`/shard=N, ordered by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> np.ndarray:
    """Return the shard index for each of `sizes`, given the shards' existing `loads`."""
    num_shards = len(loads)
    # A partial partition lists (load, node) for its occupied shards, by descending load. Nodes
    # below `num_shards` represent the shards, and each other node gets a lower-numbered parent.
    partials = [sorted(zip(loads, range(num_shards)), reverse=True)]
    partials += ([(size, num_shards + index)] for index, size in enumerate(sizes))
    parents = list(range(num_shards + len(sizes)))

    def to_heap_entry(partial: list) -> tuple[float, list]:
        return (partial[-1][0] if len(partial) == num_shards else 0) - partial[0][
            0
        ], partial

    heap = [to_heap_entry(partial) for partial in partials]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = []
        for left, right in zip_longest(
            first, [None] * (num_shards - len(second)) + second[::-1]
        ):
            if left and right:
                parent, child = sorted((left[1], right[1]))
                parents[child] = parent
                merged.append((left[0] + right[0], parent))
            elif left or right:
                merged.append(left or right)
        heapq.heappush(heap, to_heap_entry(sorted(merged, reverse=True)))

    for node, parent in enumerate(parents):
        parents[node] = parents[parent]
    return np.array(parents[num_shards:], np.int32)


def _place(groups: DataFrame, num_shards: int, batch_size: int) -> DataFrame:
    loads = np.zeros(num_shards, np.int64)
    assignments = [with_sql_columns(groups.limit(0), shard="0")]
    for tier in _split_into_size_tiers(groups, batch_size):
        assignments.append(
            materialize(_assign_tier_to_shards(tier, loads - loads.min()))
        )
        for shard, size in assignments[-1].groupBy("shard").sum("size").collect():
            loads[shard] += size
    return union_all(assignments)


def _split_into_size_tiers(groups: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield the groups in tiers of decreasing size, with a `batch` number added to each group."""
    groups = with_sql_columns(groups, octave="length(bin(size))")
    tier_ranges = []
    for octave, count in sorted(
        groups.groupBy("octave").count().collect(), reverse=True
    ):
        if tier_ranges:
            _, max_octave, groups_in_tier = tier_ranges[-1]
            if (
                groups_in_tier + count <= batch_size
                or max_octave - octave < OCTAVES_PER_TIER
            ):
                tier_ranges[-1] = octave, max_octave, groups_in_tier + count
                continue
        tier_ranges.append((octave, octave, count))

    # Defer one batch per tier so it can correct the imbalance left by the other batches.
    deferred = []
    for min_octave, max_octave, count in tier_ranges:
        num_batches = -(-count // batch_size)
        tier = groups.filter(col("octave").between(min_octave, max_octave))
        tier = with_sql_columns(tier, batch=f"pmod(xxhash64(key), {num_batches})")
        if num_batches > 1:
            if deferred:
                yield union_all(deferred)
            yield tier.filter("batch > 0")
            deferred = []
        deferred.append(tier.filter("batch = 0"))
    if deferred:
        yield union_all(deferred)


def _assign_tier_to_shards(tier: DataFrame, loads: np.ndarray) -> DataFrame:
    (total_size,) = tier.selectExpr("coalesce(sum(size), 0)").first()
    # Skip shards above the load this tier can bring the rest up to, as they would skew the spreads.
    target_load = min(
        (np.sort(loads).cumsum() + total_size) / np.arange(1, len(loads) + 1)
    )
    eligible_shards = np.flatnonzero(loads <= target_load).astype(np.int32)

    def assign_batch(batch: pa.Table) -> pa.Table:
        batch = batch.select(["key", "size"]).sort_by("key")
        sizes = batch["size"].to_pylist()
        scaled_loads = (loads[eligible_shards] * (sum(sizes) / total_size)).tolist()
        return batch.append_column(
            "shard", [eligible_shards[largest_differencing(sizes, scaled_loads)]]
        )

    return tier.groupBy("batch").applyInArrow(
        assign_batch, "key binary, size long, shard int"
    )
