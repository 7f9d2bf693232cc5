"""Array routines that the operators share inside their tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive runs of `lengths` starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges `start, start + 1, ...`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row, and wherever any of `columns` differs from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose `sizes` exceed `limit` by less than their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The number of bytes in each text, or of values in each list; 0 for null."""
    measure = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    return measure(texts).fill_null(0).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `limit` bytes in `column`. No row is split."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_by_size(byte_lengths(batch[column]), limit)
        )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null `texts` end to end, and the offsets that divide them."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, positions, data = texts.buffers()
    first = np.frombuffer(positions, np.int64)[texts.offset]
    return np.frombuffer(data, np.uint8, count=offsets[-1], offset=first), offsets


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of `lists` end to end, and the offsets that divide them."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """One value of `dtype` starting at every byte of `data`, with zeros past its end."""
    padded = np.concatenate((data, np.zeros(np.dtype(dtype).itemsize, np.uint8)))
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))
