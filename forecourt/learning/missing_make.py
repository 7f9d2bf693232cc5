"""Predict a vehicle's make from its model text using a decision list (Yarowsky, 1994).

The features are the full text, its tokens, word bigrams and character n-grams. Training records
each feature's most likely make and its reliability. Prediction uses the most reliable feature, so
trim levels and promo text shared by all makes rank low, and a typo leaves other features intact.
"""

from pyspark.sql import DataFrame

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.functions.text import (
    is_blank,
    normalize_key_or_null,
    tokenize_name,
    word_bigrams,
)
from forecourt.functions.times import is_before
from forecourt.scale.joins import skew_safe_join
from forecourt.scale.ranking import build_mode_expr
from forecourt.sources.scratch import materialize

CHAR_NGRAM_SIZE = 5


def fit(train_df: DataFrame) -> DataFrame:
    """Learn each feature's most likely make and reliability from `model`, `label` and `count`.

    Each make's name is added as a training example, since sellers often include it in the model
    field. The empty-string feature aggregates all examples and serves as the fallback.
    """
    make_names_df = train_df.groupBy("label").agg(
        *aliased_columns(count="sum(count)", model="label")
    )
    train_df = train_df.unionByName(make_names_df)
    by_feature_label = (
        _explode_features(train_df)
        .unionByName(with_sql_columns(train_df, clue="''"))
        .groupBy("clue", "label")
    )
    return (
        by_feature_label.agg(*aliased_columns(count="sum(count)"))
        .groupBy("clue")
        .agg(
            *aliased_columns(
                make=build_mode_expr("label", "count"),
                reliability="max(count) / (sum(count) + 1)",
            )
        )
    )


def suggest_makes(models_df: DataFrame, decision_list_df: DataFrame) -> DataFrame:
    """Add `suggested_make` and `confidence` to distinct rows with a `model` column."""
    decision_list_df = materialize(decision_list_df)
    candidates_df = skew_safe_join(
        _explode_features(models_df), decision_list_df, ["clue"], "left"
    )
    best_match_df = candidates_df.groupBy(*models_df.columns).agg(
        *aliased_columns(
            make=build_mode_expr("make", "reliability"), reliability="max(reliability)"
        )
    )
    fallback_df = decision_list_df.filter("clue = ''").selectExpr(
        "max(struct(make, reliability))"
    )
    return best_match_df.withColumn("last_resort", fallback_df.scalar()).selectExpr(
        *models_df.columns,
        "coalesce(make, last_resort.make) AS suggested_make",
        "coalesce(reliability, last_resort.reliability) AS confidence",
    )


def predict_missing_make(staged_df: DataFrame, cutoff: str) -> DataFrame:
    """Train on listings posted with a make before `cutoff`; suggest a make per model in the rest."""
    labelled_df = with_sql_columns(staged_df, label=normalize_key_or_null("make"))
    split_columns = aliased_columns(
        trains=f"label IS NOT NULL AND {is_before('posting_date', cutoff)}"
    )
    counts_df = materialize(
        labelled_df.groupBy("model", "label", *split_columns).count()
    )
    counts_df = counts_df.filter(f"NOT {is_blank('model')}")
    scoring_df = (
        counts_df.filter("NOT trains")
        .groupBy("model")
        .agg(
            *aliased_columns(
                labelled_rows="sum(if(label IS NULL, 0, count))",
                unlabelled_rows="sum(if(label IS NULL, count, 0))",
            )
        )
    )
    return suggest_makes(scoring_df, fit(counts_df.filter("trains").drop("trains")))


def _explode_features(models_df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct feature (`clue`) of its model text."""
    bigrams = word_bigrams("words")
    ngram_starts = f"sequence(1, greatest(length(letters) - {CHAR_NGRAM_SIZE - 1}, 1))"
    char_ngrams = f"transform({ngram_starts}, i -> '#' || substring(letters, i, {CHAR_NGRAM_SIZE}))"
    features = f"array_distinct(concat(array('=' || lower(model)), words, {bigrams}, {char_ngrams}))"
    tokenized_df = with_sql_columns(
        with_sql_columns(models_df, words=tokenize_name("model")),
        letters="'^' || array_join(words, '')",
    )
    return tokenized_df.selectExpr(*models_df.columns, f"explode({features}) AS clue")
