"""TF-IDF weights for word shingles, using corpus-wide document frequencies.

A corpus has about as many distinct shingles as words, so the counts do not fit on a single node.
The text is read once and never shuffled:

1. Each task splits its documents into *chunks*. A chunk sends each distinct shingle and its count
   to a hash *bucket*. Counts are pre-aggregated, so even a frequent shingle is sent once per chunk.
2. Each bucket sums the counts and responds to each chunk with the IDF of its shared shingles, those
   that occur in more than one document.
3. Each chunk joins the responses to its *postings*, which map shingles to documents.

Entries are packed into one row per (chunk, bucket) pair for the shuffle, at about six bytes each.
"""

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from forecourt.llm.arrays import (
    to_list_array,
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    sliding_byte_view,
    concat_ranges,
    mix64,
    split_batches,
)
from forecourt.llm.rows import DIGEST_BYTES, digest, valid_utf8_text, text_or_empty
from forecourt.llm.words import shingle_hashes
from forecourt.sources.scratch import materialize

BYTES_PER_CHUNK = 8 << 20
BYTES_PER_BLOCK = 1 << 19
# Hash width that identifies a shingle within a bucket. About one shingle in 200 million collides.
HASH_BYTES = 6

REQUESTS_SCHEMA = "chunk long, bucket long, first long, hashes binary, counts array<int>, postings binary"
RESPONSES_SCHEMA = "chunk long, places array<int>, shingles array<long>, idf array<float>, postings binary"
VECTORS_SCHEMA = (
    "content binary, shingles array<long>, weights array<float>, private double"
)


def build_shingle_vectors(
    documents: DataFrame,
    shingle_size: int,
    smoothing: float,
    min_shared_ratio: float,
    bytes_per_chunk: int = BYTES_PER_CHUNK,
) -> DataFrame:
    """Build a vector for each distinct text with at least `min_shared_ratio` of its weight shared.

    A shingle's weight is its term frequency times ln(1 + 1 / (df / N + smoothing)). `content` is
    the text's digest. `shingles` and `weights` cover the shingles that also occur in other
    documents, and `private` is the total weight of the rest. A text with fewer than `shingle_size`
    words counts as a single shingle, and a text with no words produces no vector.
    """
    texts = documents.select(
        digest(text_or_empty()).alias("content"), valid_utf8_text().alias("text")
    )
    num_docs, total_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    num_buckets = total_bytes // bytes_per_chunk + 1

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "text", bytes_per_chunk)
        for chunk_id, chunk in enumerate(
            chunks, start=TaskContext.get().partitionId() << 32
        ):
            yield _build_idf_requests(chunk, chunk_id, shingle_size, num_buckets)

    def compute_idf(doc_freq):
        return np.log1p(1 / (doc_freq / num_docs + smoothing))

    def build_responses(bucket: pa.Table) -> pa.Table:
        return _build_idf_responses(bucket, compute_idf)

    def build_chunk_vectors(chunk: pa.Table) -> pa.Table:
        return _build_vectors(chunk, compute_idf(1), min_shared_ratio)

    # Sort so that a retried task produces the same chunks.
    requests = texts.sortWithinPartitions("content").mapInArrow(
        build_requests, REQUESTS_SCHEMA
    )
    responses = materialize(
        requests.groupBy("bucket").applyInArrow(build_responses, RESPONSES_SCHEMA)
    )
    return (
        responses.groupBy("chunk")
        .applyInArrow(build_chunk_vectors, VECTORS_SCHEMA)
        .dropDuplicates(["content"])
    )


def _build_idf_requests(
    chunk: pa.RecordBatch, chunk_id: int, shingle_size: int, num_buckets: int
) -> pa.RecordBatch:
    """Build one request row per bucket, attaching the postings to one row chosen by chunk id."""
    blocks = split_batches([chunk], "text", BYTES_PER_BLOCK)
    hashes, counts = map(
        np.concatenate, zip(*(shingle_hashes(b["text"], shingle_size) for b in blocks))
    )
    doc_indices = np.repeat(
        np.arange(len(chunk), dtype=np.min_scalar_type(len(chunk))), counts
    )
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = doc_indices[order]

    posting_starts = np.flatnonzero(run_start_mask(hashes, doc_indices))
    shingle_starts = np.flatnonzero(run_start_mask(hashes[posting_starts]))
    counts = np.diff(shingle_starts, append=len(posting_starts)).astype(np.int32)
    postings = _compress(
        contents=flatten_bytes(chunk["content"])[0],
        holders=doc_indices[posting_starts],
        repeats=np.diff(posting_starts, append=len(hashes)).astype(np.int32),
        counts=counts,
    )

    hashes = hashes[posting_starts[shingle_starts]]
    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(hashes))
    low_bytes = (
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
    )
    buffers = map(pa.py_buffer, ((offsets * HASH_BYTES).astype(np.int32), low_bytes))
    postings_row = mix64(np.array([chunk_id], np.uint64)) % max(len(bucket_starts), 1)
    return pa.record_batch(
        {
            "chunk": np.full(len(bucket_starts), chunk_id),
            "bucket": bucket_ids[bucket_starts],
            "first": bucket_starts,
            "hashes": pa.Array.from_buffers(
                pa.binary(), len(bucket_starts), [None, *buffers]
            ),
            "counts": to_list_array(counts, offsets),
            "postings": pa.array([None, postings]).take(
                1 * (np.arange(len(bucket_starts)) == postings_row)
            ),
        }
    )


def _build_idf_responses(requests: pa.Table, compute_idf: Callable) -> pa.Table:
    """Return each request's shared shingles, with their IDF and indices in the chunk (`places`)."""
    counts, offsets = flatten_lists(requests["counts"])
    low_bytes, _ = flatten_bytes(requests["hashes"].combine_chunks())
    hashes = sliding_byte_view(low_bytes, "<u8")[:-1:HASH_BYTES] << 8 * (8 - HASH_BYTES)
    _, inverse = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(inverse, counts)[inverse]

    shared_indices = np.flatnonzero(doc_freqs > 1)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    positions = shared_indices + np.repeat(
        requests["first"].to_numpy() - offsets[:-1], np.diff(shared_offsets)
    )
    shingle_ids = hashes[shared_indices].view(np.int64) ^ requests["bucket"][0].as_py()
    return pa.table(
        {
            "chunk": requests["chunk"],
            "places": to_list_array(positions.astype(np.int32), shared_offsets),
            "shingles": to_list_array(shingle_ids, shared_offsets),
            "idf": to_list_array(
                compute_idf(doc_freqs[shared_indices]).astype(np.float32),
                shared_offsets,
            ),
            "postings": requests["postings"],
        }
    )


def _build_vectors(
    responses: pa.Table, unshared_idf: float, min_shared_ratio: float
) -> pa.Table:
    postings = _decompress(responses["postings"].drop_null()[0].as_py())
    digests = postings["contents"].reshape(-1, DIGEST_BYTES)
    positions, shingles, idf = (
        flatten_lists(responses[name])[0] for name in ("places", "shingles", "idf")
    )

    counts = postings["counts"][positions]
    posting_indices = concat_ranges(
        lengths_to_offsets(postings["counts"])[positions], counts
    )
    doc_indices = postings["holders"][posting_indices]
    term_freqs = postings["repeats"][posting_indices]
    weights = (np.repeat(idf, counts) * term_freqs).astype(np.float32)

    postings["repeats"][posting_indices] = 0
    unshared_weight = unshared_idf * np.bincount(
        postings["holders"], postings["repeats"], len(digests)
    )
    shared_weight = np.bincount(doc_indices, weights, len(digests))
    meets_threshold = (shared_weight > 0) & (
        shared_weight >= min_shared_ratio * (shared_weight + unshared_weight)
    )

    selected = np.flatnonzero(meets_threshold[doc_indices])
    selected = selected[np.lexsort((posting_indices[selected], doc_indices[selected]))]
    offsets = lengths_to_offsets(
        np.bincount(doc_indices, minlength=len(digests))[meets_threshold]
    )
    return pa.table(
        {
            "content": pa.array(map(bytes, digests[meets_threshold]), pa.binary()),
            "shingles": to_list_array(np.repeat(shingles, counts)[selected], offsets),
            "weights": to_list_array(weights[selected], offsets),
            "private": unshared_weight[meets_threshold],
        }
    )


def _compress(**arrays: np.ndarray) -> bytes:
    archive = io.BytesIO()
    sink = pa.BufferOutputStream()
    np.savez(archive, **arrays)
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(archive.getbuffer())
    return sink.getvalue().to_pybytes()


def _decompress(data: bytes) -> dict[str, np.ndarray]:
    return dict(
        np.load(
            io.BytesIO(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read())
        )
    )
