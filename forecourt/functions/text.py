"""Text normalization. Trimming removes only leading and trailing U+0020 spaces."""

import re
import string
from collections.abc import Sequence

from forecourt.functions.sql import literal

# Word delimiters other than the space: ASCII whitespace and all punctuation except the apostrophe.
# Java compiles a class of single characters to one table lookup; ranges can be far slower.
_WORD_BREAK = r"[\t\n\x0b\f\r" + re.escape(string.punctuation.replace("'", "")) + "]"


def title_case(text: str, common_values: Sequence[str] = ()) -> str:
    """Capitalize each word: "ab-c 2.4T d'OR" becomes "Ab-C 2.4t D'or".

    `initcap` breaks words only at spaces, so every other break is followed by "~ " for the duration
    of the call. A column's `usual` values, plain lower-case words, are looked up instead.
    """
    title_cased = (
        f"replace(initcap(regexp_replace({text}, r'{_WORD_BREAK}', '$0~ ')), '~ ')"
    )
    if not common_values:
        return title_cased
    map_entries = ", ".join(
        f"{literal(value)}, {literal(value.title())}" for value in common_values
    )
    return f"coalesce(try_element_at(map({map_entries}), {text}), {title_cased})"


def is_blank(text: str) -> str:
    """Check whether `text` is null, empty or all spaces."""
    return f"(trim({text}) = '' IS NOT FALSE)"


def normalize_key(text: str) -> str:
    """Trim and uppercase a name or VIN for comparison."""
    return f"upper(trim({text}))"


def normalize_key_or_null(text: str) -> str:
    """Apply `normalize_key`, returning null for blank text."""
    return f"nullif({normalize_key(text)}, '')"


def strip_prefix(text: str, prefix: str) -> str:
    """Remove `prefix`, which `text` must start with, and trim the rest. A null prefix is a no-op."""
    return f"ifnull(trim(substring({text}, char_length({prefix}) + 1)), {text})"


def words(text: str) -> str:
    """Split `text` on spaces into an array of non-empty tokens."""
    return f"array_remove(split({text}, ' '), '')"


def tokenize_name(text: str) -> str:
    """Split a name into lowercase tokens, preserving internal hyphens, dots and apostrophes."""
    token_pattern = r"[\p{L}\p{N}]++(?:[-.\x27][\p{L}\p{N}]++)*+"
    return f"regexp_extract_all(lower({text}), r'{token_pattern}', 0)"


def word_bigrams(tokens: str) -> str:
    """Build bigrams from an array of tokens, ending with the last token as a unigram."""
    return (
        f"transform({tokens}, (word, i) -> concat_ws(' ', word, get({tokens}, i + 1)))"
    )
