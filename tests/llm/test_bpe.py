import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.bpe import Vocabulary, decode, encode, round_trip
from forecourt.llm.transducers import SINGLE_BYTES, MergeTransducer, StreamDecoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    make_documents,
)

BYTE_RANKS = {token: rank for rank, token in enumerate(SINGLE_BYTES)}


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.VOCABULARY_FILE)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=40),
    st.lists(st.text("abc", max_size=40), max_size=8),
    st.sampled_from([30, 10_000]),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks(tokens, pieces, capacity):
    ranks = BYTE_RANKS | {token.encode(): 256 + n for n, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks, capacity)
    tiktoken_encode = make_tiktoken_encoder(Vocabulary(ranks))
    for piece in pieces:
        assert np.frombuffer(
            transducer.encode(piece.encode()), "<u4"
        ).tolist() == tiktoken_encode(piece)


def test_lookahead_is_bounded_and_transitions_are_cached(vocabulary):
    transducer = MergeTransducer(vocabulary.ranks, 10**6)
    pieces = [
        b"a" * 50_000,
        b"." * 50_000,
        bytes(random.Random(0).choices(b"etaoinsh", k=50_000)),
    ]
    outputs = [transducer.encode(piece) for piece in pieces]
    cache_size = len(transducer.transitions)
    assert max(map(len, transducer.transitions)) <= 2 * max(map(len, vocabulary.ranks))
    assert [transducer.encode(piece) for piece in pieces] == outputs
    assert len(transducer.transitions) == cache_size


@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=3).map(str.encode)),
    st.integers(1, 5),
)
def test_stream_decoder_matches_full_decode_for_any_chunk_size(parts, chunk_size):
    data = b"".join(parts)
    decoder = StreamDecoder(np.array(SINGLE_BYTES, object))
    decoded = [
        decoder.feed(np.array(list(data[n : n + chunk_size])))
        for n in range(0, len(data), chunk_size)
    ]
    assert "".join(decoded) + decoder.finish() == data.decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder(np.array(SINGLE_BYTES, object))
    assert [decoder.feed([byte]) for byte in "aé🙂".encode()] == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "🙂",
    ]


@pytest.mark.parametrize("name", [queries.VOCABULARY_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_for_edge_case_texts(spark, name):
    rng = random.Random(0)
    vocabulary = Vocabulary.read(name)
    parts = [
        "'s",
        "'S",
        "'ll",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "　",
        "é",
        "é",
    ]
    parts += [
        "漢",
        "🙂",
        "12",
        "½",
        "the",
        "<|endoftext|>",
        "'",
        "_",
        "\x00",
        "﻿",
        "ส",
        "й",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    documents = make_documents(spark, enumerate(texts))
    result_rows = round_trip(documents, vocabulary).orderBy("doc_id").collect()
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert [(row.token_ids, row.decoded) for row in result_rows] == [
        (tiktoken_encode(t), t) for t in texts
    ]


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_character(spark):
    cases = [(None, ""), ([], ""), ([97, None, 999, -1], "a���"), ([0xC3], "�")]
    df = spark.createDataFrame(cases, "token_ids array<int>, expected string").coalesce(
        1
    )
    decoded = decode(df, Vocabulary(BYTE_RANKS)).collect()
    assert all(row.decoded == row.expected for row in decoded)


@pytest.mark.parametrize("packed", [False, True])
def test_handles_edge_case_rows(odd_documents, vocabulary, packed):
    decoded_df = decode(encode(odd_documents, vocabulary, packed), vocabulary)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    expected = Counter(
        (n, len(tiktoken_encode(text or "")), text or "")
        for n, text, _ in EDGE_CASE_ROWS
    )
    assert collect_multiset(decoded_df, "doc_id", "n_tokens", "decoded") == expected
    added_columns = ["token_ids", "n_tokens", "decoded", "round_trips"]
    round_trip_df = round_trip(odd_documents.filter("doc_id = 4"), vocabulary, packed)
    assert_input_columns_preserved(
        round_trip_df, odd_documents.drop("text"), added_columns
    )


def test_handles_empty_input(no_documents, vocabulary):
    assert decode(encode(no_documents, vocabulary), vocabulary).count() == 0


def test_query_matches_tiktoken(spark, sample_dir, sample_documents, vocabulary):
    expected = Counter()
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    for doc_id, text in sample_documents.select("doc_id", "text").collect():
        token_ids = np.array(tiktoken_encode(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (token_ids, text.encode())
        )
        expected[(doc_id, len(token_ids), *digests)] += 1
    assert (
        collect_multiset(queries.token_round_trips(spark, sample_dir), "*") == expected
    )
