import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    make_documents,
    replace_random_words,
    prose,
)


def remove_repeats_by_brute_force(rows, width):
    """Yield (doc_id, removed_spans, kept_bytes) per row by counting every sliding byte window."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[n : n + width] for text in texts for n in range(len(text) - width + 1)
    )
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for n in range(len(text) - width + 1):
            if window_counts[text[n : n + width]] > 1:
                mask[n : n + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield row[0], spans, bytes(
            byte for byte, is_repeat in zip(text, mask) if not is_repeat
        )


def collect_removal_results(result_df):
    rows = result_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), kept_bytes)
        for doc_id, spans, kept_bytes in rows
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), min_size=1, max_size=90),
    st.integers(1, 20),
)
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    data = bytes(values)
    order = suffix_array(np.array(values, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        list(adjacent_common_prefixes(np.array(values, np.uint8), order, depth))
        == expected_lcp
    )


def test_respects_min_length_and_document_boundaries(spark):
    rows = [
        (1, "<abcde>"),
        (2, "[abcde]"),
        (3, "(abcd)"),
        (4, "uvw"),
        (5, "xyz"),
        (6, "uvwxyz"),
    ]
    assert collect_multiset(
        remove_repeats(make_documents(spark, rows, 1), 5), "doc_id", "kept_bytes"
    ) == Counter(
        [
            (1, b"<>"),
            (2, b"[]"),
            (3, b"(abcd)"),
            (4, b"uvw"),
            (5, b"xyz"),
            (6, b"uvwxyz"),
        ]
    )


@pytest.mark.parametrize(("width", "crowd"), [(1, 256), (13, 256), (24, 2)])
def test_two_letter_texts_with_overlaps_and_runs_match_brute_force(
    strained, width, crowd
):
    rng = random.Random(width)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 90))) for _ in range(120)]
    rows = list(
        enumerate([*texts, "xy" * 9, "q" * width, "r" * (width + 1), "s" * 3000])
    )
    result_df = remove_repeats(make_documents(strained, rows), width, crowd)
    assert collect_removal_results(result_df) == Counter(
        remove_repeats_by_brute_force(rows, width)
    )


def test_splits_skewed_anchors_without_losing_matches(spark):
    passage = prose("passage", 90)
    line = prose("line", 45)
    original = prose("original", 400)
    rows = [(n, f"{prose(n, 70)} {passage} {prose(-n, 70)}") for n in range(1, 40)]
    rows += [
        (n, f"{prose(n // 2, 30)} {line} {prose(-n, 70)}") for n in range(100, 140)
    ]
    rows += [(n, replace_random_words(original, n, n % 3)) for n in range(200, 230)]
    result_df = remove_repeats(make_documents(spark, rows), segments_per_anchor=4)
    assert collect_removal_results(result_df) == Counter(
        remove_repeats_by_brute_force(rows, 400)
    )


def test_handles_edge_case_rows(odd_documents):
    result_df = remove_repeats(odd_documents, 100)
    assert collect_removal_results(result_df) == Counter(
        remove_repeats_by_brute_force(EDGE_CASE_ROWS, 100)
    )
    assert_input_columns_preserved(
        result_df, odd_documents, ["removed_spans", "kept_bytes"]
    )


def test_handles_empty_input(no_documents):
    assert remove_repeats(no_documents).count() == 0


def test_query_matches_brute_force(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter()
    for doc_id, spans, kept_bytes in remove_repeats_by_brute_force(rows, 400):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected[
            doc_id, len(kept_bytes) + num_removed, num_removed, len(spans), digest
        ] += 1
    assert collect_multiset(queries.repeated_passages(spark, data_dir), "*") == expected
    assert any(row[2] for row in expected)
