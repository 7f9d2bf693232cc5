"""License detection using sentence-matching rules (German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing a license keyword are normalized and mapped to
known sentence ids, and ordered rules are matched against the id sequence. The scan is a single
projection of built-in functions, with no shuffle and no Python on the workers.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from forecourt.llm import license_catalog as catalog
from forecourt.llm.rows import temp_column_names, text_or_empty

# Split on terminal punctuation, or on a line that is blank or has only comment markers. Other line
# breaks are not boundaries, since license headers wrap mid-sentence.
SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r#*/;-]*\n"
# Shorter sentences with no license keyword, such as clause numbers, do not interrupt a match.
MIN_PROSE_LENGTH = 30
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "©": " copyright ",
    "license-identifier": "license",
}


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = catalog.SENTENCE_PATTERNS,
    rules: Sequence[catalog.Rule] = catalog.RULES,
) -> DataFrame:
    """Scan each text in full and add `sentence_ids`, sorted `licenses` and `license_category`.

    Licenses are deduplicated and use SPDX identifiers where available. The category is the most
    restrictive among them. Null or empty text, or text that only mentions or negates a license, gets
    no licenses and the category "none". All rows are preserved.
    """
    sequence_col, matches_col = temp_column_names(documents, "sequence", "found")
    ranks = transform(matches_col, lambda match: match["rank"])
    return (
        documents.withColumn(
            sequence_col, _identifier_sequence(text_or_empty(), sentence_patterns)
        )
        .withColumn(matches_col, _apply_rules(col(sequence_col), rules))
        .withColumns(
            {
                "sentence_ids": regexp_extract_all(
                    sequence_col, lit(_with_token_boundaries(r"(?!PROSE)\S+")), 0
                ),
                "licenses": array_sort(array_distinct(col(matches_col)["license"])),
                "license_category": lit(list(catalog.CATEGORIES))[
                    coalesce(array_max(ranks), lit(0))
                ],
            }
        )
        .drop(sequence_col, matches_col)
    )


def _with_token_boundaries(pattern: str) -> str:
    """Wrap `pattern` so it matches only whole whitespace-delimited tokens."""
    return rf"(?<!\S)(?:{pattern})(?!\S)"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is referenced multiple times."""
    return transform(array(value), func)[0]


def _has_license_keyword(text: Column) -> Column:
    keywords = lit(list(catalog.LICENSE_KEYWORDS))
    return _evaluate_once(
        lower(text),
        lambda lowered: exists(keywords, lambda keyword: lowered.contains(keyword)),
    )


def _normalize(sentence: Column) -> Column:
    normalized = lower(sentence)
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    without_periods = regexp_replace(normalized, r"(?<!\d)\.|\.(?!\d)", " ")
    return trim(regexp_replace(without_periods, r"[^\p{L}\p{N}.]+", " "))


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids that match a normalized sentence, ordered by match position."""

    def match_pattern(sentence_id: str, pattern: str) -> Column:
        pattern = _with_token_boundaries(pattern)
        name = regexp_replace(
            regexp_extract(sentence, pattern, 0), pattern, sentence_id
        )
        position = regexp_instr(sentence, lit(pattern))
        return when(
            sentence.rlike(pattern), struct(position.alias("place"), name.alias("name"))
        )

    matches = array_compact(
        array(*(match_pattern(*entry) for entry in sentence_patterns.items()))
    )
    fallback = when(
        sentence.rlike(_with_token_boundaries(catalog.UNKNOWN_GRANT)), "UNKNOWN_GRANT"
    )
    sentence_ids = _evaluate_once(
        array_join(sort_array(matches)["name"], " "),
        lambda names: when(names != "", names).otherwise(fallback),
    )
    return when(
        sentence.rlike(_with_token_boundaries(catalog.DENIAL)), "DENIAL"
    ).otherwise(sentence_ids)


def _identifier_sequence(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    """Convert `text` to space-separated sentence ids, with one PROSE per run of other text."""

    def classify_sentence(sentence: Column) -> Column:
        ids = _evaluate_once(
            _normalize(sentence),
            lambda normalized: _match_sentence_ids(normalized, sentence_patterns),
        )
        is_prose = length(sentence) >= MIN_PROSE_LENGTH
        return when(_has_license_keyword(sentence), ids).when(is_prose, "PROSE")

    sequence = array_join(transform(split(text, SENTENCE_END), classify_sentence), " ")
    collapsed = regexp_replace(sequence, "PROSE (?=PROSE)", "")
    return when(_has_license_keyword(text), collapsed).otherwise("")


def _apply_rules(sequence: Column, rules: Sequence[catalog.Rule]) -> Column:
    """Apply `rules` in order and return each matched `license` with its category `rank`."""
    rule_array = array(
        *(
            struct(
                lit(rule.license).alias("license"),
                lit(catalog.CATEGORIES.index(rule.category)).alias("rank"),
                lit(
                    _with_token_boundaries(f"{catalog.HEADER}(?:{rule.sequence})")
                ).alias("pattern"),
            )
            for rule in rules
        )
    )

    def make_state(remaining: Column, licenses: Column) -> Column:
        return struct(remaining.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        def to_license_struct(match: Column) -> Column:
            name = regexp_replace(match, rule["pattern"], rule["license"])
            return struct(name.alias("license"), rule["rank"].alias("rank"))

        matches = regexp_extract_all(acc["rest"], rule["pattern"], 0)
        remaining = regexp_replace(acc["rest"], rule["pattern"], lit("TAKEN"))
        return make_state(
            remaining, concat(acc["found"], transform(matches, to_license_struct))
        )

    empty_array = array().cast("array<struct<license: string, rank: int>>")
    licenses = aggregate(rule_array, make_state(sequence, empty_array), apply_rule)[
        "found"
    ]
    return when(sequence != "", licenses).otherwise(empty_array)
