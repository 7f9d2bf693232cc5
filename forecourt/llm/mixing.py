"""Interleave sources so that every prefix of the stream matches the target weights.

Each source is shuffled and split into equal-sized blocks. `pfair` assigns every block a slot such
that each source stays less than one block away from its target share. Weights are never rounded, so
this holds for a stream of any length.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, xxhash64

from forecourt.functions.sql import with_sql_columns
from forecourt.llm.pfair import SourceSet, assign_slots
from forecourt.llm.rows import (
    temp_column_names,
    full_row_key,
    text_or_empty,
    with_cumulative_offset,
)
from forecourt.sources.scratch import materialize

BLOCK_BYTES = 8192
# Weights are held in driver memory, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float]


def assign_mix_positions(
    documents: DataFrame,
    weights: Weights,
    slots: int | None = None,
    block_size: int = BLOCK_BYTES,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign every document a position in a stream that interleaves each `source` by `weights`.

    Adds `source_offset` (the document's start within its shuffled source), the `block` containing
    that offset, the block's `release`, `deadline` and `slot`, and `in_mix`. Order by slot and offset
    to read the stream. `size` defaults to the text's byte length and is clamped to at least 1.

    `in_mix` flags the first `slots` slots; by default, those until the first source is exhausted.
    After that its slots stay idle, so the other sources keep their proportions. Weights are relative,
    and weights for absent sources are ignored. Null is a valid source. All rows are preserved; those
    whose source has no positive weight get no slot and are not in the mix.
    """
    return _place(
        documents, weights, slots, block_size, _document_size(size), _shuffle_key(seed)
    )


def build_mixed_stream(
    documents: DataFrame,
    weights: Weights,
    slots: int | None = None,
    block_size: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `assign_mix_positions` flags as `in_mix`, unchanged and in stream order.

    Positions are computed on a narrow projection, and the texts are joined back at the end. Identical
    rows are deduplicated before that join, which restores one copy per assigned position.
    """
    key_col, slot_col, offset_col = temp_column_names(
        documents, "key", "slot", "offset"
    )
    metadata_df = documents.select(
        full_row_key().alias("key"),
        "source",
        _shuffle_key(seed).alias("lot"),
        _document_size(None).alias("size"),
    )
    plan_df = _place(
        materialize(metadata_df), weights, slots, block_size, col("size"), col("lot")
    )
    positions = (
        plan_df.filter("in_mix")
        .select("key", "slot", "source_offset")
        .toDF(key_col, slot_col, offset_col)
    )
    distinct_df = documents.withColumn(key_col, full_row_key()).dropDuplicates(
        [key_col]
    )
    return (
        distinct_df.join(positions, key_col)
        .orderBy(slot_col, offset_col)
        .drop(key_col, slot_col, offset_col)
    )


def compute_temperature_quotas(
    documents: DataFrame, exponent: float = 0.5, block_size: int = BLOCK_BYTES
) -> dict[str | None, int]:
    """Compute per-source block quotas that downsample large sources without repeating small ones.

    A source up to the mean size is used in full. A source `r` times that size is capped at
    `r ** exponent` times the mean. Use the quotas as weights and their sum as the number of slots.
    """
    block_counts = count_blocks(documents, block_size)
    mean = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        s: min(n, math.ceil(mean * (n / mean) ** exponent))
        for s, n in block_counts.items()
    }


def count_blocks(
    documents: DataFrame, block_size: int = BLOCK_BYTES, size: Column | None = None
) -> dict[str | None, int]:
    """Count the blocks in each source, including any partial final block."""
    totals = documents.groupBy(col("source").cast("string")).agg(
        F.sum(_document_size(size))
    )
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return {source: -(-total // block_size) for source, total in rows}


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale positive `weights`, parsed as exact decimals, to the smallest integers in the same ratio."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    common_denominator = math.lcm(*(share.denominator for share in shares))
    return [int(share * common_denominator) for share in shares]


def _place(
    documents: DataFrame,
    weights: Weights,
    slots: int | None,
    block_size: int,
    size: Column,
    shuffle_key: Column,
) -> DataFrame:
    block_counts = count_blocks(documents, block_size, size)
    sources = sorted(
        (s for s in block_counts if weights.get(s, 0) > 0), key=lambda s: (s is None, s)
    )
    integer_weights = to_integer_weights([weights[source] for source in sources])
    source_set = SourceSet(
        sources, integer_weights, [block_counts[source] for source in sources]
    )
    if slots is None:
        slots = min(source_set.last_deadlines(), default=0)

    schedule = materialize(assign_slots(documents.sparkSession, source_set))
    schedule_cols = temp_column_names(documents, *schedule.columns)
    source_col, block_col, release_col, deadline_col, slot_col = schedule_cols
    source = col("source").cast("string")
    positioned_df = with_cumulative_offset(
        documents, "source_offset", source, shuffle_key, size
    )
    positioned_df = with_sql_columns(
        positioned_df, block=f"source_offset DIV {block_size}"
    )
    join_condition = source.eqNullSafe(col(source_col)) & (
        col("block") == col(block_col)
    )
    return with_sql_columns(
        positioned_df.join(schedule.toDF(*schedule_cols), join_condition, "left"),
        release=release_col,
        deadline=deadline_col,
        slot=slot_col,
        in_mix=f"coalesce({slot_col} < {slots}, false)",
    ).drop(*schedule_cols)


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty())


def _document_size(size: Column | None) -> Column:
    return greatest(
        octet_length(text_or_empty()) if size is None else size, lit(1)
    ).cast("long")
