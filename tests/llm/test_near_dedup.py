import hashlib
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex

from forecourt.llm import queries
from forecourt.llm.arrays import mix64
from forecourt.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    weighted_minhash,
)
from forecourt.llm.shingle_weights import build_shingle_vectors
from forecourt.llm.words import Words
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_multiset,
    make_documents,
    replace_random_words,
    prose,
)


def compute_reference_tfidf(texts, smoothing=0.01):
    def count_shingles(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        return Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        )

    term_freqs = [count_shingles(text) for text in texts]
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    idf = {
        s: math.log1p(1 / (n / len(texts) + smoothing)) for s, n in doc_freqs.items()
    }
    return [
        {s: n * idf[s] for s, n in counts.items()} for counts in term_freqs
    ], doc_freqs


def cluster_by_brute_force(rows):
    ids, texts = zip(*rows)
    vectors, _ = compute_reference_tfidf(texts)
    totals = [sum(vector.values()) for vector in vectors]
    inverted_index = defaultdict(list)
    for doc_index, vector in enumerate(vectors):
        for shingle in vector:
            inverted_index[shingle].append(doc_index)
    overlaps = Counter()
    for shingle, doc_indices in inverted_index.items():
        for a, b in combinations(doc_indices, 2):
            overlaps[a, b] += min(vectors[a][shingle], vectors[b][shingle])
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= 0.8 * (totals[a] + totals[b] - n)
    ]
    labels = list(ids)
    for a, b in edges + [(n, texts.index(text)) for n, text in enumerate(texts)]:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return Counter(zip(ids, labels))


def test_tokenizes_into_case_insensitive_alphanumeric_words():
    prefix = "abcdefghijklmnopq"
    words = Words(
        pa.array(
            ["Één, twee—3!", "", "?", "één", f"twee 3 {prefix}r {prefix}s {prefix}R"]
        )
    )
    hashes = words.hashes().tolist()
    assert list(words.counts) == [3, 0, 0, 1, 5]
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 0, 1, 2, 6, 7, 6]


@pytest.mark.parametrize("shingles", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(shingles):
    rng = np.random.default_rng(shingles)
    hashes = mix64(np.arange(shingles, dtype="u8"))
    seeds = rng.integers(2**64, size=8000, dtype="u8")
    left = rng.uniform(0.5, 9, shingles).astype(np.float32)
    for right in left * np.float32(0.8), rng.permuted(left):
        matches = weighted_minhash(hashes, left, seeds) == weighted_minhash(
            hashes, right, seeds
        )
        jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        assert matches.mean() == pytest.approx(jaccard, abs=0.02)


def test_weights_use_global_document_frequency_across_chunks_and_buckets(spark):
    texts = [
        f"{prose(n, 30)} {prose(n % 7, 20)} {prose('all', 8)} {prose('all', 8)}"
        for n in range(60)
    ]
    texts += [texts[0], "two words", "Two words!", "..."]
    vectors, doc_freqs = compute_reference_tfidf(texts, smoothing=0)
    actual = build_shingle_vectors(
        make_documents(spark, enumerate(texts)), 5, 0, 0, bytes_per_chunk=1500
    )
    actual = {row.content: row for row in actual.collect()}
    assert len(actual) == 62
    for text, vector in zip(texts[:-1], vectors):
        row = actual[hashlib.sha256(text.encode()).digest()[:16]]
        shared = sorted(
            weight for shingle, weight in vector.items() if doc_freqs[shingle] > 1
        )
        assert sorted(row.weights) == pytest.approx(shared)
        assert row.private == pytest.approx(
            sum(vector.values()) - sum(shared), abs=1e-6
        )


@pytest.mark.parametrize("block_size", [2000, 500_000])
def test_large_clusters_chains_and_near_misses_match_brute_force(strained, block_size):
    texts = [replace_random_words(prose("popular", 200), n, n % 6) for n in range(90)]
    texts += [prose("chain", 200)]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], f"step {step}", 3))
    texts += [
        f"{prose('boilerplate', 60)} {prose(n // 2, 40 + n % 2 * 30)}"
        for n in range(160)
    ]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        make_documents(strained, rows), shingles_per_block=block_size
    )
    expected = cluster_by_brute_force(rows)
    assert collect_multiset(result_df, "doc_id", "class_id") == expected
    cluster_sizes = Counter(label for _, label in expected)
    assert 20 < cluster_sizes[0] < 90 and cluster_sizes[90] == 26


def test_idf_downweights_common_passages(spark):
    rows = [(n, f"{prose('common', 104)} {prose(n, 10)}") for n in range(60)]
    rows += [(n, f"{prose('rare', 104)} {prose(n, 10)}") for n in (100, 101)]
    result_df = find_near_duplicates(make_documents(spark, rows), SimilarityConfig())
    assert collect_multiset(
        result_df.filter("NOT kept"), "doc_id", "class_id", "class_size"
    ) == {(101, 100, 2): 1}


def test_handles_edge_case_rows(odd_documents):
    actual = collect_multiset(
        find_near_duplicates(odd_documents).filter("class_size > 1"), "*"
    )
    empty_text_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    assert actual == Counter([*empty_text_rows, (4, 4, 2, True), (4, 4, 2, False)])
    deduped_df = drop_near_duplicates(odd_documents)
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (n,) for n in (1, 3, 4, 5, 5, None, -7, 2**62, 8)
    )
    assert_input_columns_preserved(deduped_df, odd_documents, [])


def test_handles_empty_input_and_documents_without_words(spark, no_documents):
    assert find_near_duplicates(no_documents).count() == 0
    result_df = find_near_duplicates(
        make_documents(spark, [(1, "?"), (2, "!"), (3, "?")])
    )
    assert collect_multiset(result_df, "doc_id", "class_id") == Counter(
        [(1, 1), (2, 2), (3, 1)]
    )


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = cluster_by_brute_force(
        sample_documents.select("doc_id", "text").collect()
    )
    assert (
        collect_multiset(
            queries.near_duplicates(spark, sample_dir), "doc_id", "class_id"
        )
        == expected
    )
