"""Predict rejection probability for flagged listings, so those likely to pass are reviewed first."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from forecourt import schemas
from forecourt.functions.sql import aliased_columns, inline_rows
from forecourt.functions.times import is_before
from forecourt.learning.linear import (
    assemble_features,
    coefficient_literal,
    weighted_sum,
)
from forecourt.operators.review import filter_flagged
from forecourt.scale.ranking import latest_per_key
from forecourt.sources.scratch import materialize

# Binary features for a listing's quality issues and missing fields.
FEATURES = {
    **{flag: f"{flag} = 1" for flag in schemas.ISSUE_FLAGS.names},
    "several_issues": f"{' + '.join(schemas.ISSUE_FLAGS.names)} > 1",
    "junk_model": "model_quality_status = 'invalid'",
    "no_price": "price_quality_status = 'missing'",
    "low_price": "price_quality_status = 'suspiciously_low'",
    "high_price": "price_quality_status = 'suspiciously_high'",
    "no_mileage": "mileage_quality_status = 'missing'",
    "no_condition": "vehicle_condition IS NULL",
    "no_color": "exterior_color IS NULL",
    "no_drivetrain": "drivetrain IS NULL",
}

_LABEL = (
    "try_element_at(map('rejected', 1, 'approved', 0, 'updated', 0), approval_status)"
)


def fit(train_df: DataFrame) -> str:
    """Fit a logistic regression of `label` on `FEATURES` and return a SQL probability expression.

    Listings are pre-aggregated by feature values in one pass, so the solver iterates over at most
    2 ** len(FEATURES) combinations regardless of the number of listings.
    """
    counts_df = train_df.groupBy(*FEATURES).agg(
        *aliased_columns(rejected="sum(label)", decided="count(*)")
    )
    # A small pseudocount for both classes keeps the fit finite when only one class is present.
    label_weights = [("1D", "rejected + 0.001D"), ("0D", "decided - rejected + 0.001D")]
    weighted_df = counts_df.select(
        assemble_features(FEATURES), "rejected", "decided"
    ).selectExpr("features", inline_rows(["label", "weight"], label_weights))
    model = LogisticRegression(weightCol="weight", regParam=0.005).fit(weighted_df)
    logit = f"{coefficient_literal(model.intercept)} + {weighted_sum(FEATURES, model.coefficients.toArray())}"
    return f"1 / (1 + exp(-({logit})))"


def predict_review_outcome(
    classified_df: DataFrame, reviews_df: DataFrame, cutoff: str
) -> DataFrame:
    """Train on flagged listings whose latest review is a decision before `cutoff`; score the rest."""
    features_df = (
        filter_flagged(classified_df)
        .filter("listing_id IS NOT NULL")
        .groupBy("listing_id")
        .agg(
            *aliased_columns(
                **{
                    name: f"max(int({condition}))"
                    for name, condition in FEATURES.items()
                }
            )
        )
    )
    latest_reviews_df = latest_per_key(
        reviews_df, ["listing_id"], ["reviewed_at", "approval_status"]
    )
    labels_df = latest_reviews_df.selectExpr(
        "listing_id", f"{_LABEL} AS label", "reviewed_at"
    )
    joined_df = materialize(features_df.join(labels_df, "listing_id", "left"))
    is_train = f"(label IS NOT NULL AND {is_before('reviewed_at', cutoff)})"
    train_df = joined_df.filter(is_train)
    probability = "double(NULL)" if train_df.isEmpty() else fit(train_df)
    return joined_df.filter(f"NOT {is_train}").selectExpr(
        "listing_id", "label", f"{probability} AS reject_probability"
    )
