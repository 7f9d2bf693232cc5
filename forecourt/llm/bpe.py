"""Byte-level BPE tokenization that produces the same token ids as tiktoken for the same ranks.

Each worker streams its rows through its own transducer. There is no shuffle.
"""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from forecourt.llm.arrays import (
    to_list_array,
    flatten_bytes,
    flatten_lists,
    split_batches,
)
from forecourt.llm.rows import valid_utf8_text
from forecourt.llm.transducers import (
    SINGLE_BYTES,
    BoundedCache,
    MergeTransducer,
    StreamDecoder,
)

# Pre-tokenization pattern for the byte-level rank files. Splits text into contractions, words,
# numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4
# Capacity of each per-worker cache. At this size the caches use about 150 MB in total.
CACHE_CAPACITY = 300_000
MAX_CACHED_PIECE_LENGTH = 64
BYTES_PER_BATCH = 1 << 20
IDS_PER_DECODE_CHUNK = 4096

Conversion = Callable[[pa.Array], list[pa.Array]]


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if not self.ranks.keys() >= set(SINGLE_BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Read a .tiktoken file from a local `directory`, which defaults to $TOKENIZER_DIR."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as lines:
            entries = map(bytes.split, lines)
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Replace `text` with its `token_ids` and `n_tokens`, without truncation or special tokens.

    The ids are an array or, if `packed`, the little-endian unsigned 32-bit integers that training
    jobs read. Null or empty text produces no tokens. All rows are preserved.
    """

    def make_converter(vocabulary: Vocabulary) -> Conversion:
        return _Encoder(vocabulary, packed).encode

    utf8_df = documents.withColumn("text", valid_utf8_text())
    return _convert_column(
        utf8_df, "text", _encoded_schema(packed), vocabulary, make_converter
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `token_ids` (array or packed binary) with a `decoded` text column.

    Empty input decodes to an empty string. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """

    def make_converter(vocabulary: Vocabulary) -> Conversion:
        return _Decoder(vocabulary).decode

    return _convert_column(
        encoded_df, "token_ids", "decoded string", vocabulary, make_converter
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode in one pass, adding `decoded` and `round_trips` to the `encode` output."""

    def make_converter(vocabulary: Vocabulary) -> Conversion:
        encoder = _Encoder(vocabulary, packed)
        decoder = _Decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids, counts = encoder.encode(texts)
            (decoded,) = decoder.decode(ids)
            return [ids, counts, decoded, pc.equal(decoded, texts)]

        return encode_and_decode

    output_ddl = f"{_encoded_schema(packed)}, decoded string, round_trips boolean"
    utf8_df = documents.withColumn("text", valid_utf8_text())
    return _convert_column(utf8_df, "text", output_ddl, vocabulary, make_converter)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, packed: bool):
        transducer = MergeTransducer(vocabulary.ranks, CACHE_CAPACITY)
        self._transduce = lambda piece: transducer.encode(piece.encode())
        self._remembered = BoundedCache(self._transduce, CACHE_CAPACITY)
        self._split = regex.compile(vocabulary.pattern).findall
        self._packed = packed

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        ids = pa.array(map(self._ids_of, texts.to_pylist()), pa.binary())
        data, offsets = flatten_bytes(ids)
        offsets //= ID_BYTES
        return [
            ids if self._packed else to_list_array(data.view("<i4"), offsets),
            np.diff(offsets),
        ]

    def _ids_of(self, text: str) -> bytes:
        pieces = self._split(text)
        if max(map(len, pieces), default=0) <= MAX_CACHED_PIECE_LENGTH:
            return b"".join(map(self._remembered.__getitem__, pieces))
        return b"".join(
            self._remembered.get(piece) or self._transduce(piece) for piece in pieces
        )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._unknown = max(vocabulary.ranks.values()) + 1
        tokens = np.full(
            self._unknown + 1, "\N{REPLACEMENT CHARACTER}".encode(), object
        )
        for token, rank in vocabulary.ranks.items():
            tokens[rank] = token
        self._stream = StreamDecoder(tokens)

    def decode(self, token_ids: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(token_ids.type):
            values, offsets = flatten_lists(token_ids)
            rows = np.split(values, offsets[1:-1])
        else:
            packed = token_ids.fill_null(b"").to_pylist()
            rows = (np.frombuffer(row, "<u4", len(row) // ID_BYTES) for row in packed)
        return [pa.array(map(self._text_of, rows), pa.string())]

    def _text_of(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown).astype(
            np.int64
        )
        chunks = (
            ids[start : start + IDS_PER_DECODE_CHUNK]
            for start in range(0, len(ids), IDS_PER_DECODE_CHUNK)
        )
        return "".join(map(self._stream.feed, chunks)) + self._stream.finish()


def _encoded_schema(packed: bool) -> str:
    return f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"


def _convert_column(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    vocabulary: Vocabulary,
    make_converter: Callable[[Vocabulary], Conversion],
) -> DataFrame:
    """Replace `input_col` with the columns in `output_ddl`, using a converter built on each worker."""
    broadcast = df.sparkSession.sparkContext.broadcast({"vocabulary": vars(vocabulary)})
    converted_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(input_col, *converted_schema.names).schema
    # Alias pass-through columns by position, since mapInArrow cannot handle every column name.
    aliased_fields = [
        StructField(f"column_{n}", field.dataType)
        for n, field in enumerate(passthrough_schema)
    ]
    result_schema = StructType([*aliased_fields, *converted_schema])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, so cache the converter and its tables there.
        if "conversion" not in broadcast.value:
            broadcast.value["conversion"] = make_converter(
                Vocabulary(**broadcast.value["vocabulary"])
            )
        converter = broadcast.value["conversion"]
        for batch in split_batches(batches, input_col, BYTES_PER_BATCH):
            yield pa.record_batch(
                [*batch.columns[1:], *converter(batch[input_col])], result_schema.names
            )

    quoted_names = (f"`{name.replace('`', '``')}`" for name in passthrough_schema.names)
    input_df = df.select(input_col, *quoted_names).toDF(
        input_col, *(field.name for field in aliased_fields)
    )
    return input_df.mapInArrow(convert_batches, result_schema).toDF(
        *passthrough_schema.names, *converted_schema.names
    )
