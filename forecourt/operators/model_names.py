"""Derive canonical model names from free text containing trims, typos and promotional wording.

There is no reference list of models, so names are inferred from the listings:

1. A word that follows many different first words ("sport", "crew") is a trim, not part of a name.
2. A text's base name is its first word, or its first two if that word rarely ends a name ("gran").
3. A base name maps to a much more frequent one of the same make if it is a typo of that name, or
   that name concatenated with a suffix. The rest are canonical, unless many makes share them.
4. A text that starts with promotional wording maps to the most frequent name that it mentions.

Every step is an aggregation or equi-join on distinct spellings, with no all-pairs comparison.
"Many" is weighted by share of listings, so rare outliers do not affect results at any data volume.
"""

from pyspark.sql import DataFrame

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.functions.text import (
    normalize_key_or_null,
    tokenize_name,
    title_case,
    word_bigrams,
)
from forecourt.scale.joins import skew_safe_join, semi_join, anti_join
from forecourt.scale.ranking import latest_per_key, build_mode_expr
from forecourt.sources.scratch import materialize

# The count thresholds are effective cardinalities; see `_effective_cardinality`.
MIN_TRIM_PREDECESSORS = 2.5
MIN_TRIM_MAKES = 1.2
MIN_NAME_END_RATIO = 0.2
MAX_MAKES_PER_NAME = 5
# Minimum parent-to-variant frequency ratio for a merge. Related models often differ by one letter,
# so a substitution requires a higher ratio than a deletion, insertion or transposition.
MIN_FREQUENCY_RATIO = 5
MIN_SUBSTITUTION_FREQUENCY_RATIO = 100
# Short names often match by chance, so each character below this length multiplies the ratio.
MIN_DISTINCTIVE_LENGTH = 4
PENALTY_PER_MISSING_CHAR = 10


def canonical_model_names(repaired: DataFrame) -> DataFrame:
    """Return one row per make and model text, with its `canonical_model` and `listings` count.

    `matched_by` is 'name', 'typo', 'run_together' or 'mention'. Both `canonical_model` and
    `matched_by` are null for unmatched text, such as a placeholder.
    """
    spellings = _tokenize_distinct_models(repaired)
    leading_tokens = with_sql_columns(
        spellings.filter("is_name AND size(words) > 0"),
        first="words[0]",
        second="get(words, 1)",
    )
    trims = materialize(_detect_trims(leading_tokens))
    parsed_models = materialize(_with_base_names(leading_tokens, trims))
    base_names = materialize(
        parsed_models.groupBy("make", "key", "head")
        .agg(*aliased_columns(count="sum(listings)"))
        .groupBy("make", "key")
        .agg(
            *aliased_columns(
                support="sum(count)", name=title_case(build_mode_expr("head", "count"))
            )
        )
    )
    variants = materialize(
        _find_typos(base_names).unionByName(_find_concatenated_names(base_names, trims))
    )
    generic_keys = _effective_cardinality(parsed_models, "key", "make").filter(
        f"variety > {MAX_MAKES_PER_NAME}"
    )
    canonical_names = anti_join(
        anti_join(base_names, variants, ["make", "key"]), generic_keys, ["key"]
    )
    canonical_names = materialize(canonical_names)
    parents = canonical_names.selectExpr("make", "key AS parent", "support", "name")
    name_lookup = latest_per_key(
        skew_safe_join(variants, parents, ["make", "parent"]),
        ["make", "key"],
        ["support", "name", "matched_by"],
    ).unionByName(with_sql_columns(canonical_names, matched_by="'name'"))

    mentions = latest_per_key(
        skew_safe_join(
            _extract_ngram_keys(spellings.filter("NOT is_name")),
            canonical_names,
            ["make", "key"],
        ),
        ["make", "model"],
        ["support", "name"],
    )
    match_columns = ["make", "model", "name AS canonical_model", "matched_by"]
    matches = skew_safe_join(parsed_models, name_lookup, ["make", "key"]).selectExpr(
        *match_columns
    )
    matches = matches.unionByName(
        with_sql_columns(mentions, matched_by="'mention'").selectExpr(*match_columns)
    )
    return spellings.join(matches, ["make", "model"], "left").select(
        *matches.columns, "listings"
    )


def _strip_non_alphanumeric(text: str) -> str:
    return rf"regexp_replace({text}, r'[^\p{{L}}\p{{N}}]', '')"


def _tokenize_distinct_models(repaired: DataFrame) -> DataFrame:
    """Tokenize each distinct model text, stripping any leading model year or make."""
    model_counts = repaired.groupBy(
        *aliased_columns(make=normalize_key_or_null("make")), "model"
    ).agg(
        *aliased_columns(
            listings="count(*)", is_name="bool_and(model_quality_status = 'accepted')"
        )
    )
    without_year = r"regexp_replace(model, r'^ *(19|20)\d\d\b', '')"
    tokenized = with_sql_columns(
        model_counts, words=tokenize_name(without_year), own=tokenize_name("make")
    )
    starts_with_make = "slice(words, 1, array_size(own)) = own"
    words = f"if({starts_with_make}, slice(words, array_size(own) + 1, array_size(words)), words)"
    return materialize(with_sql_columns(tokenized, words=words).drop("own")).dropna(
        subset=["make", "model"]
    )


def _effective_cardinality(
    df: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    """Compute the effective number of values per key (inverse Simpson index): n if listings are
    split evenly across n values, and near 1 if one value dominates, however many others exist.
    """
    counts = df.groupBy(key_column, value_column).agg(
        *aliased_columns(count="double(sum(listings))")
    )
    return counts.groupBy(key_column).agg(
        *aliased_columns(variety="pow(sum(count), 2) / sum(count * count)")
    )


def _detect_trims(leading_tokens: DataFrame) -> DataFrame:
    across_models = _effective_cardinality(leading_tokens, "second", "first").filter(
        f"variety >= {MIN_TRIM_PREDECESSORS}"
    )
    across_makes = _effective_cardinality(leading_tokens, "second", "make").filter(
        f"variety >= {MIN_TRIM_MAKES}"
    )
    trims = semi_join(across_models, across_makes, ["second"])
    return trims.selectExpr("second", "true AS is_trim")


def _with_base_names(leading_tokens: DataFrame, trims: DataFrame) -> DataFrame:
    flagged = with_sql_columns(
        skew_safe_join(leading_tokens, trims, ["second"], "left"),
        ends="second IS NULL OR is_trim IS TRUE",
    )
    first_word_stats = flagged.groupBy("make", "first").agg(
        *aliased_columns(ends_share="sum(if(ends, listings, 0)) / sum(listings)")
    )
    base_name = (
        f"if(ends OR ends_share >= {MIN_NAME_END_RATIO}, first, first || ' ' || second)"
    )
    return skew_safe_join(flagged, first_word_stats, ["make", "first"]).selectExpr(
        "make",
        "model",
        "listings",
        f"{base_name} AS head",
        f"{_strip_non_alphanumeric(base_name)} AS key",
    )


def _short_name_penalty(length: str) -> str:
    """Build the SQL multiplier on the required frequency ratio for a name of the given `length`."""
    return f"pow({PENALTY_PER_MISSING_CHAR}, greatest({MIN_DISTINCTIVE_LENGTH} - {length}, 0))"


def _with_parent_lengths(base_names: DataFrame) -> DataFrame:
    """Add the key `lengths` of each make's base names that are frequent enough to be parents."""
    parents_by_make = base_names.filter(f"support >= {MIN_FREQUENCY_RATIO}").groupBy(
        "make"
    )
    return skew_safe_join(
        base_names,
        parents_by_make.agg(*aliased_columns(lengths="collect_set(length(key))")),
        ["make"],
    )


def _find_typos(base_names: DataFrame) -> DataFrame:
    """Find base names one edit from a more frequent one by joining on single-character deletions."""
    candidates = _with_parent_lengths(base_names).filter(
        "length(key) <= array_max(lengths) + 1"
    )
    deletions = with_sql_columns(
        with_sql_columns(
            candidates.drop("lengths"), omitted="explode(sequence(0, length(key)))"
        ),
        rest="left(key, omitted) || substring(key, omitted + 2)",
    )
    deletions = with_sql_columns(deletions, digits=r"regexp_replace(key, r'\D', '')")
    blocking_keys = ["make", "digits", "rest"]
    parents = latest_per_key(deletions, blocking_keys, ["support", "key"]).selectExpr(
        *blocking_keys, "key AS parent", "support AS parent_support"
    )
    sort_chars = "sort_array(split({}, ''))".format
    is_substitution = f"length(key) = length(parent) AND {sort_chars('key')} != {sort_chars('parent')}"
    min_ratio = f"if({is_substitution}, {MIN_SUBSTITUTION_FREQUENCY_RATIO}, {MIN_FREQUENCY_RATIO})"
    length_penalty = _short_name_penalty("least(length(key), length(parent))")
    return (
        skew_safe_join(deletions, parents, blocking_keys)
        .filter(f"parent_support >= support * {min_ratio} * {length_penalty}")
        .selectExpr("make", "key", "parent", "'typo' AS matched_by")
    )


def _find_concatenated_names(base_names: DataFrame, trims: DataFrame) -> DataFrame:
    """Find base names made of a more frequent one plus a suffix containing letters, like "ca250xr".

    The short-name penalty is skipped if the suffix is a known trim, as in "rx7sport", because a
    chance match is unlikely.
    """
    splits = with_sql_columns(_with_parent_lengths(base_names), cut="explode(lengths)")
    splits = with_sql_columns(
        splits, parent="left(key, cut)", second="substring(key, cut + 1)"
    ).filter(r"length(second) > 1 AND second RLIKE r'\p{L}'")
    parents = base_names.selectExpr(
        "make", "key AS parent", "support AS parent_support"
    )
    return (
        skew_safe_join(
            skew_safe_join(splits, parents, ["make", "parent"]),
            trims,
            ["second"],
            "left",
        )
        .filter(
            f"parent_support >= support * {MIN_FREQUENCY_RATIO} * if(is_trim, 1, {_short_name_penalty('cut')})"
        )
        .selectExpr("make", "key", "parent", "'run_together' AS matched_by")
    )


def _extract_ngram_keys(spellings: DataFrame) -> DataFrame:
    """Explode each text into its word unigrams and bigrams, with a join key for each."""
    ngrams = with_sql_columns(
        spellings, phrase=f"explode(concat(words, {word_bigrams('words')}))"
    )
    return with_sql_columns(ngrams, key=_strip_non_alphanumeric("phrase"))
