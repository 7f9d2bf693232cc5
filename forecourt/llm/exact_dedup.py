"""Incremental exact deduplication of a corpus ingested in batches.

Texts are duplicates if they are identical after ASCII lowercasing. Each batch becomes an immutable
`Snapshot`: its distinct texts, grouped by SHA-256, and a binary fuse filter per bucket of digests.
The digests of a new batch are probed against the filters of each earlier snapshot. Only candidate
matches are joined to that snapshot's texts and compared byte by byte.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.llm.arrays import split_batches
from forecourt.llm.fuse_filter import FuseFilter
from forecourt.llm.rows import select_rows_by_key, row_key, text_or_empty
from forecourt.scale.joins import skew_safe_join, union_all
from forecourt.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    create_scratch_folder,
)

KEYS_PER_FILTER = 100_000
KEYS_PER_PROBE = 1_000_000
BYTES_PER_BATCH = 4 << 20
MEMBERS_SCHEMA = "doc_id long, row_key binary, sha binary, ticket long"
TEXTS_SCHEMA = "key long, sha binary, text binary"
FILTERS_SCHEMA = "bucket long, buckets long, seed int, segment_length int, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """One ingested batch, stored as three immutable Parquet tables under `path`."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls, documents: DataFrame, path: str, keys_per_filter: int = KEYS_PER_FILTER
    ) -> "Snapshot":
        """Write `documents` to a new `path`. Filters are written last and mark it as complete."""
        snapshot = cls(documents.sparkSession, path)
        normalized_df = documents.select(
            col("doc_id").cast("long"),
            row_key().alias("row_key"),
            text_or_empty().cast("binary").alias("text"),
        ).mapInArrow(_normalize, "doc_id long, row_key binary, text binary, sha binary")
        members = with_sql_columns(
            normalized_df.drop("text"), ticket="monotonically_increasing_id()"
        )
        members.write.parquet(f"{path}/members")
        texts = normalized_df.select("sha", "text").distinct()
        texts.selectExpr("xxhash64(sha) AS key", "sha", "text").write.parquet(
            f"{path}/texts"
        )

        num_buckets = snapshot.texts.count() // keys_per_filter + 1

        def build_filter(keys: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(keys["key"].to_numpy())
            return pa.table(
                {
                    "bucket": keys["bucket"][:1],
                    "buckets": [num_buckets],
                    "seed": pa.array([fuse_filter.seed], pa.int32()),
                    "segment_length": pa.array(
                        [fuse_filter.segment_length], pa.int32()
                    ),
                    "cells": [fuse_filter.cells.tobytes()],
                }
            )

        filters = _group_by_bucket(snapshot.texts, num_buckets).applyInArrow(
            build_filter, FILTERS_SCHEMA
        )
        filters.write.parquet(f"{path}/filters")
        return snapshot

    @property
    def members(self) -> DataFrame:
        """One row per document, with the `sha` of its text and a unique row id (`ticket`)."""
        return self.spark.read.schema(MEMBERS_SCHEMA).parquet(f"{self.path}/members")

    @property
    def texts(self) -> DataFrame:
        """One row per distinct normalized `text`, with its `sha` and 64-bit filter `key`."""
        return self.spark.read.schema(TEXTS_SCHEMA).parquet(f"{self.path}/texts")

    def screen(
        self, incoming: "Snapshot", keys_per_probe: int = KEYS_PER_PROBE
    ) -> DataFrame:
        """Return the keys of `incoming` that may be in this snapshot, without reading any text.

        Filters are replicated to cap each group at about `keys_per_probe` keys, even with few buckets.
        """
        filters = self.spark.read.schema(FILTERS_SCHEMA).parquet(f"{self.path}/filters")
        (num_buckets,) = filters.select("buckets").first() or [1]
        # Use a multiple of the bucket count so all keys in a probe group map to the same filter.
        num_groups = num_buckets * (
            incoming.texts.count() // (num_buckets * keys_per_probe) + 1
        )
        replicas = with_sql_columns(
            filters,
            bucket=f"explode(sequence(bucket, {num_groups - 1}, {num_buckets}))",
        )

        def probe_filters(keys: pa.Table, filter_table: pa.Table) -> pa.Table:
            keys = np.unique(keys["key"].to_numpy())
            is_candidate = np.zeros(len(keys), bool)
            for row in filter_table.to_pylist():
                cells = np.frombuffer(row["cells"], np.uint8)
                is_candidate |= FuseFilter(
                    row["seed"], row["segment_length"], cells
                ).may_contain(keys)
            return pa.table({"key": keys[is_candidate]})

        cogrouped = _group_by_bucket(incoming.texts, num_groups).cogroup(
            replicas.groupBy("bucket")
        )
        return cogrouped.applyInArrow(probe_filters, "key long")

    def holds(self, incoming: "Snapshot") -> DataFrame:
        """Return the `sha` of each text in `incoming` with a byte-for-byte match in this snapshot."""
        candidate_keys = materialize(self.screen(incoming))
        incoming_df = incoming.texts.join(candidate_keys, "key", "left_semi")
        stored_df = self.texts.join(candidate_keys, "key", "left_semi").selectExpr(
            "key", "text AS stored"
        )
        return incoming_df.join(stored_df, "key").filter("text = stored").select("sha")


def group_exact_duplicates(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the `find_exact_duplicates` columns and `row_key` for every document in `snapshots`."""
    indexed_snapshots = list(enumerate(snapshots))
    members = union_all(
        with_sql_columns(snapshot.members, delivery=str(n))
        for n, snapshot in indexed_snapshots
    )
    # Each group is keyed by its digest and the earliest batch with a verified match for its text.
    origins = [
        with_sql_columns(earlier.holds(later), delivery=str(m), origin=str(n))
        for (n, earlier), (m, later) in combinations(indexed_snapshots, 2)
    ]
    if origins:
        earliest_df = (
            union_all(origins)
            .groupBy("delivery", "sha")
            .agg(*aliased_columns(origin="min(origin)"))
        )
        members = skew_safe_join(
            members, materialize(earliest_df), ["delivery", "sha"], "left"
        )
    members = with_sql_columns(
        members,
        origin="coalesce(origin, delivery)" if origins else "delivery",
        claim="struct(doc_id, row_key, delivery, ticket)",
    )
    groups = members.groupBy("origin", "sha").agg(
        *aliased_columns(best="max(claim)", group_size="count(*)")
    )
    return skew_safe_join(members, groups, ["origin", "sha"]).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "claim = best AS kept",
        "lower(hex(sha)) AS text_sha256",
        "row_key",
    )


def find_exact_duplicates(documents: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalized `text_sha256` per row.

    The input is ingested in `num_batches` batches, which does not affect the result. Exactly one row
    per duplicate group is kept, even if entire rows are identical: the one with the largest id
    (nulls sort first). Null and empty texts are equal. Empty input produces empty output.
    """
    return _mark_duplicates(documents, num_batches).drop("row_key")


def drop_exact_duplicates(documents: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return the input rows that `find_exact_duplicates` marks as `kept`, unchanged."""
    return select_rows_by_key(
        documents,
        _mark_duplicates(documents, num_batches).filter("kept").select("row_key"),
    )


def ingest_batch(
    batch_df: DataFrame, path: str, previous_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Write `batch_df` as a snapshot at `path` and return one row per previously unseen text."""
    snapshot = Snapshot.write(batch_df, path)
    unseen_df = snapshot.members.groupBy("sha").agg(
        *aliased_columns(best="max(struct(doc_id, row_key))")
    )
    for previous in previous_snapshots:
        unseen_df = unseen_df.join(previous.holds(snapshot), "sha", "left_anti")
    return select_rows_by_key(batch_df, unseen_df.select("best.row_key"))


def _mark_duplicates(documents: DataFrame, num_batches: int) -> DataFrame:
    spark = documents.sparkSession
    batch_id = pmod(xxhash64("doc_id"), lit(num_batches))

    def ingest_and_group() -> DataFrame:
        batches = (documents.filter(batch_id == i) for i in range(num_batches))
        return group_exact_duplicates(
            [Snapshot.write(batch, create_scratch_folder(spark)) for batch in batches]
        )

    return materialize_and_clean_up(spark, ingest_and_group)


def _group_by_bucket(texts: DataFrame, num_buckets: int):
    return texts.selectExpr(f"pmod(key, {num_buckets}) AS bucket", "key").groupBy(
        "bucket"
    )


def _normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", BYTES_PER_BATCH):
        texts = pc.ascii_lower(batch["text"].cast(pa.string(), safe=False)).cast(
            pa.binary()
        )
        digests = [hashlib.sha256(text).digest() for text in texts.to_pylist()]
        yield batch.set_column(2, "text", texts).append_column("sha", pa.array(digests))
