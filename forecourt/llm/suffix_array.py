"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), within a single task.

Only S-type suffixes (smaller than the next suffix) are sorted by comparison. The order of the
remaining, L-type suffixes is induced from them in one scan over the first-byte buckets.
"""

import numpy as np

from forecourt.llm.arrays import run_start_mask, lengths_to_offsets, sliding_byte_view


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of non-empty `data`, sorted by each suffix's first `depth` bytes."""
    is_s_type = _s_type_mask(data)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    suffixes = np.empty(len(data), np.int64)

    # Reverse so that a shorter suffix sorts before a longer one that continues with zero bytes.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    # A cheap presort on the first eight bytes leaves nearly sorted input for the full comparison.
    for prefix_dtype in ">u8", f"V{depth}":
        s_suffixes = s_suffixes[
            np.argsort(sliding_byte_view(data, prefix_dtype)[s_suffixes], kind="stable")
        ]
    # S-type suffixes go at the end of their bucket, after the L-type suffixes.
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffixes[np.arange(len(s_suffixes)) + cumulative_l_counts[data[s_suffixes]]] = (
        s_suffixes
    )

    _induce_l_type(data, ~is_s_type, suffixes, bucket_offsets)
    return suffixes


def adjacent_common_prefixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous one, up to `depth`.

    If two adjacent suffixes are still adjacent after dropping their common first byte, the LCP
    decreases by one. Bytes are therefore compared only at the start of such a chain, and every
    `depth` positions along it.
    """
    positions = np.arange(len(data))
    previous = np.empty_like(suffixes)
    previous[suffixes] = np.append(len(data), suffixes[:-1])
    is_reducible = np.zeros(len(data), bool)
    is_reducible[1:] = (np.diff(previous) == 1) & (data[:-1] == data[previous[1:] - 1])
    is_reducible[::depth] = False
    chain_starts = np.flatnonzero(~is_reducible)
    match_ends = chain_starts + _common_prefix_lengths(
        data, chain_starts, previous[chain_starts], 2 * depth
    )
    return np.minimum(match_ends[np.cumsum(~is_reducible) - 1] - positions, depth)[
        suffixes
    ]


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose leading run of equal bytes is followed by a larger byte."""
    run_starts = np.flatnonzero(run_start_mask(data))
    is_s_type_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(data)))


def _induce_l_type(
    data: np.ndarray,
    is_l_type: np.ndarray,
    suffixes: np.ndarray,
    bucket_offsets: np.ndarray,
) -> None:
    """Scan `suffixes` and write each L-type predecessor to the next free slot in its bucket."""
    next_free = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, is_l_type)

    def insert_predecessors(scanned: np.ndarray) -> None:
        predecessors = scanned[follows_l_type[scanned]] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=256)
        suffixes[
            np.arange(len(predecessors))
            + np.repeat(next_free + counts - counts.cumsum(), counts)
        ] = predecessors
        next_free[:] += counts

    insert_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        # Runs of this byte append to the bucket currently being scanned.
        while scan_start < (scan_end := next_free[byte]):
            insert_predecessors(suffixes[scan_start:scan_end])
            scan_start = scan_end
        insert_predecessors(suffixes[scan_start : bucket_offsets[byte + 1]])


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    windows = sliding_byte_view(data, "<u8")
    limits = np.minimum(len(data) - np.maximum(left, right), max_length)
    lengths = np.zeros(len(left), np.int64)
    active_pairs, offset = np.arange(len(left)), 0
    while len(active_pairs):
        diff_bits = (
            windows[left[active_pairs] + offset] ^ windows[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active_pairs = active_pairs[(diff_bits == 0) & (offset < limits[active_pairs])]
    return np.minimum(lengths, limits)
