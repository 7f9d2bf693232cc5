"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

A *window* is a substring of `min_bytes` bytes. Its *anchor* is its minimizer, the lowest hash among
its fixed-length substrings, so equal windows have equal anchors. Consecutive windows with the same
anchor form a *segment*. Segments are partitioned by anchor, and each task builds suffix arrays over
its partition. The result matches that of a single suffix array over the whole corpus.

Three optimizations reduce work and skew without missing any match:

- A segment whose anchor occurs only once in the corpus has no repeats and is not shuffled.
- Identical segments are deduplicated and shuffled once, with a copy count.
- The segments of a skewed anchor are recursively repartitioned by longer anchors. In the base case
  the anchor covers the whole window, so its segments are all identical.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, length, lit

from forecourt.functions.sql import aliased_columns
from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    mix64,
    split_batches,
)
from forecourt.llm.rows import DIGEST_BYTES, row_key, temp_column_names, text_or_empty
from forecourt.llm.suffix_array import adjacent_common_prefixes, suffix_array
from forecourt.scale.joins import skew_safe_join, union_all
from forecourt.sources.scratch import materialize_and_clean_up, materialize

SEGMENTS_PER_ANCHOR = 256
WINDOWS_PER_SEGMENT = 1024
BYTES_PER_BLOCK = 1 << 16


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Adds `removed_spans`, the maximal removed runs as half-open UTF-8 byte ranges, and `kept_bytes`,
    the remaining bytes concatenated. The latter is binary because a span may split a character.

    All occurrences are removed, including those within one document, and matches never cross
    document boundaries. Null, empty and short texts are left intact. Every row is counted and
    returned regardless of its id, so duplicate rows count as repeats. `segments_per_anchor` bounds
    the size of a suffix array and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    text_bytes = text_or_empty().cast("binary")
    texts = documents.select(row_key().alias("piece"), text_bytes.alias("data"))
    repeated_spans = materialize_and_clean_up(
        documents.sparkSession,
        lambda: _find_repeated_spans(
            texts, min_bytes, 3 * min_bytes // 4, segments_per_anchor
        ),
    )
    key_col, spans_col = temp_column_names(documents, "key", "spans")
    return (
        documents.withColumn(key_col, row_key())
        .join(repeated_spans.toDF(key_col, spans_col), key_col, "left")
        .withColumn("removed_spans", coalesce(spans_col, array()))
        .withColumn(
            "kept_bytes",
            arrow_udf(_remove_spans, "binary")(text_bytes, "removed_spans"),
        )
        .drop(key_col, spans_col)
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, max_anchor_offset: int, max_variants: int
) -> DataFrame:
    """Return the `spans` covered by repeated windows in each text, keyed by `piece`.

    Anchors are hashes of `width - max_anchor_offset` bytes.
    """
    locations = materialize_and_clean_up(
        texts.sparkSession,
        lambda: _find_shared_segments(texts, width, max_anchor_offset),
    )
    segments = materialize(_deduplicate_segments(texts, locations, width))
    is_skewed = col("variants") > max_variants if max_anchor_offset else lit(False)

    span_dfs = [_find_segment_repeats(segments.filter(~is_skewed), width)]
    if not (skewed_segments := segments.filter(is_skewed)).isEmpty():
        capped_copies_expr = "explode(array_repeat(data, int(least(copies, 2))))"
        segment_texts = skewed_segments.selectExpr(
            "segment AS piece", f"{capped_copies_expr} AS data"
        )
        span_dfs.append(
            _find_repeated_spans(
                segment_texts, width, max_anchor_offset // 16, max_variants
            )
        )

    shift_expr = (
        "transform(spans, s -> struct(start + s.start AS start, start + s.end AS end))"
    )
    spans_by_text = (
        skew_safe_join(
            locations, union_all(span_dfs).toDF("segment", "spans"), ["segment"]
        )
        .groupBy("piece")
        .agg(*aliased_columns(spans=f"sort_array(flatten(collect_set({shift_expr})))"))
    )
    # Spans sorted by start are also sorted by end, so overlapping or touching spans are adjacent.
    starts_expr = (
        "filter(spans, (span, n) -> n = 0 OR get(spans, n - 1).end < span.start).start"
    )
    ends_expr = "filter(spans, (span, n) -> coalesce(span.end < get(spans, n + 1).start, true)).end"
    merge_expr = (
        f"zip_with({starts_expr}, {ends_expr}, (a, b) -> struct(a AS start, b AS end))"
    )
    return spans_by_text.selectExpr("piece", f"{merge_expr} AS spans")


def _find_shared_segments(
    texts: DataFrame, width: int, max_anchor_offset: int
) -> DataFrame:
    """Locate the segments whose anchor occurs more than once, without shuffling any text."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = split_batches([batch], "data", BYTES_PER_BLOCK)
            yield pa.concat_batches(
                [
                    _split_into_segments(block, width, max_anchor_offset)
                    for block in blocks
                ]
            )

    schema = "anchor long, segment binary, piece binary, start long, windows long, recurs boolean"
    locations = materialize(
        texts.filter(length("data") >= width).mapInArrow(segment_batches, schema)
    )
    anchor_counts = locations.groupBy("anchor").agg(
        *aliased_columns(seen="count(*) + count_if(recurs)")
    )
    shared_anchors = anchor_counts.filter("seen > 1").select("anchor")
    return skew_safe_join(
        locations.drop("recurs"), shared_anchors, ["anchor"], "left_semi"
    )


def _deduplicate_segments(
    texts: DataFrame, locations: DataFrame, width: int
) -> DataFrame:
    """Return each distinct segment with its bytes, `copies` count and anchor's `variants` count."""
    segments = locations.groupBy("anchor", "segment").agg(
        *aliased_columns(copies="count(*)", first="min(struct(piece, start, windows))")
    )
    variant_counts = segments.groupBy("anchor").agg(
        *aliased_columns(variants="count(*)")
    )
    metadata_expr = (
        "struct(anchor, segment, copies, variants, first.start, first.windows)"
    )
    segments_by_text = (
        skew_safe_join(segments, variant_counts, ["anchor"])
        .groupBy("first.piece")
        .agg(*aliased_columns(wanted=f"collect_list({metadata_expr})"))
    )
    data_expr = (
        f"substring(data, int(w.start) + 1, int(w.windows) + {width - 1}) AS data"
    )
    segment_expr = f"struct(w.anchor, w.segment, w.copies, w.variants, {data_expr})"
    return (
        texts.dropDuplicates(["piece"])
        .join(segments_by_text, "piece")
        .selectExpr(f"inline(transform(wanted, w -> {segment_expr}))")
        .toDF("anchor", "segment", "copies", "variants", "data")
    )


def _find_segment_repeats(segments: DataFrame, width: int) -> DataFrame:
    """Find each segment's repeated spans, using a suffix array per block of whole anchor groups."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in split_batches(batches, "data", BYTES_PER_BLOCK):
            block = pa.concat_batches([*buffered, batch])
            anchors = block["anchor"].to_numpy()
            if last_group_start := int(np.searchsorted(anchors, anchors[-1])):
                yield _find_repeats_in_block(block[:last_group_start], width)
            buffered = [block[last_group_start:]]
        yield from (_find_repeats_in_block(block, width) for block in buffered)

    partitioned = (
        segments.drop("variants").repartition("anchor").sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        search_partition, "piece binary, spans array<struct<start: long, end: long>>"
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, using repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_segments(
    texts: pa.RecordBatch, width: int, max_anchor_offset: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(texts["data"])
    hashes = mix64(
        _sliding_reduce(
            data.astype(np.uint64),
            width - max_anchor_offset,
            lambda a, b: (a ^ a >> 29) * GOLDEN_GAMMA + b,
        )
    )
    anchors = _sliding_reduce(hashes, max_anchor_offset + 1, np.minimum)

    window_ends = offsets[1:] - width + 1
    bounds = np.unique(
        np.concatenate(
            (np.flatnonzero(run_start_mask(anchors)), offsets[:-1], window_ends)
        )
    )
    # A window can repeat within its run only if the minimum persists after the anchor slides out.
    anchor_persists = np.append(hashes[: len(anchors) - 1] == anchors[1:], False)
    anchor_recurs = np.logical_or.reduceat(anchor_persists, bounds[:-1])
    text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    counts = -(-np.diff(bounds) // WINDOWS_PER_SEGMENT) * (
        bounds[:-1] < window_ends[text_idx]
    )

    run_idx = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[run_idx] + concat_ranges(0, counts) * WINDOWS_PER_SEGMENT
    window_counts = np.minimum(bounds[run_idx + 1] - starts, WINDOWS_PER_SEGMENT)
    data_view = memoryview(data)
    digests = [
        hashlib.sha256(data_view[start:end]).digest()[:DIGEST_BYTES]
        for start, end in zip(
            starts.tolist(), (starts + window_counts + width - 1).tolist()
        )
    ]
    return pa.record_batch(
        {
            "anchor": anchors[starts].view(np.int64),
            "segment": pa.array(digests, pa.binary()),
            "piece": texts["piece"].take(text_idx[run_idx]),
            "start": starts - offsets[text_idx[run_idx]],
            "windows": window_counts,
            "recurs": anchor_recurs[run_idx],
        }
    )


def _find_repeats_in_block(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(segments["data"])
    suffixes = suffix_array(data, width)
    # Adjacent suffixes with a common prefix of `width` bytes get the same window id.
    window_ids = np.empty_like(suffixes)
    window_ids[suffixes] = np.cumsum(
        adjacent_common_prefixes(data, suffixes, width) < width
    )

    counts = np.diff(offsets) - width + 1
    starts = concat_ranges(offsets[:-1], counts)
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    occurrences = np.bincount(
        window_ids[starts], segments["copies"].to_numpy()[segment_idx]
    )
    is_repeated = occurrences[window_ids[starts]] > 1
    starts = starts[is_repeated]
    segment_idx = segment_idx[is_repeated]
    first_idx = np.flatnonzero(
        run_start_mask(segment_idx) | (np.diff(starts, prepend=0) > width)
    )
    last_idx = first_idx + np.diff(first_idx, append=len(starts)) - 1
    starts -= offsets[segment_idx]
    spans = pa.StructArray.from_arrays(
        [starts[first_idx], starts[last_idx] + width], ["start", "end"]
    )
    matched_idx, bounds = np.unique(segment_idx[first_idx], return_index=True)
    spans = to_list_array(spans, np.append(bounds, len(first_idx)))
    return pa.record_batch(
        {"piece": segments["segment"].take(matched_idx), "spans": spans}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: pa.Scalar, text_spans: pa.Scalar) -> bytes:
        data = text.as_py()
        bounds = [
            0,
            *(bound for span in text_spans.as_py() for bound in span.values()),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(map(remove_from_text, texts, spans), texts.type)
