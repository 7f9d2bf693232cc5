"""Prefilter with a Bloom filter to avoid shuffling rows that cannot match a set of keys.

The filter has a bounded size, so more keys produce more false positives. It only selects the
candidates for exact matching, so false positives never affect the results.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from forecourt.functions.sql import aliased_columns

# The filter is a table of at most this many 64-bit words, so it can always be broadcast.
WORDS = 1 << 20
BITS_PER_KEY = 4
# Up to this many rows or keys, the extra scan costs more than it saves.
MAX_ROWS_WITHOUT_PREFILTER = 20_000


class PrefilterResult(NamedTuple):
    """Rows whose key may match (`candidates`) and rows whose key definitely does not (`rest`)."""

    candidates: DataFrame
    rest: DataFrame


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split `df` by whether each row's key may occur in `keys_df`, without shuffling `df`.

    Rows with the same key go to the same output, and matching is null-safe. Each output rescans `df`.
    """
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    word_index = f"pmod({key_hash}, {WORDS})"
    # The low bits of the hash select the word; each group of six high bits selects a bit within it.
    bit_offsets = (
        f"int(shiftright({key_hash}, {58 - 6 * n}) & 63)" for n in range(BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets)

    bloom_df = keys_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({mask})")
    )
    joined_df = df.join(broadcast(bloom_df), expr(f"{word_index} = _word"), "left")
    might_match = f"(_bits & ({mask})) <=> ({mask})"
    parts = (joined_df.filter(might_match), joined_df.filter(f"NOT ({might_match})"))
    return PrefilterResult(*(part.drop("_word", "_bits") for part in parts))
