"""Estimate a fair asking price from a vehicle's attributes.

    log price = vehicle model intercept + coefficients * (age, mileage, category effects)

Coefficients are fitted within each vehicle model, so that expensive high-mileage trucks don't bias
the mileage coefficient upwards. Intercepts with little data are shrunk towards the family, make and
global means. Each category value (condition, fuel, ...) has its own effect, which is shrunk towards
zero for rare values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from forecourt.functions.quality import MIN_MODEL_YEAR, REPORTING_YEAR
from forecourt.functions.sql import with_sql_columns, literal, aliased_columns
from forecourt.functions.text import normalize_key
from forecourt.functions.times import is_before
from forecourt.learning.linear import (
    DECIMALS,
    assemble_features,
    coefficient_literal,
    weighted_sum,
)
from forecourt.rules import DEFAULT_RULES
from forecourt.scale.joins import skew_safe_join
from forecourt.sources.scratch import materialize

CATEGORICAL_FEATURES = (
    "vehicle_condition",
    "title_status",
    "fuel_type",
    "transmission",
    "drivetrain",
)
INPUT_COLUMNS = (
    "listing_price",
    "posting_date",
    "make",
    "model",
    "year",
    "mileage",
    *CATEGORICAL_FEATURES,
)
# A category value with this many observations has its effect shrunk by half.
CATEGORY_PRIOR_WEIGHT = 10

# Ordered coarse to fine. A group whose size equals its prior weight counts as much as its parent.
HIERARCHY = (("make",), ("make", "family"), ("make", "family", "model"))
HIERARCHY_PRIOR_WEIGHTS = (2, 1, 8)

_HIERARCHY_KEYS = {
    "make": normalize_key("make"),
    "model": normalize_key("model"),
    "family": f"substring_index({normalize_key('model')}, ' ', 1)",
}
_IS_VALID_YEAR = f"year BETWEEN {MIN_MODEL_YEAR} AND {REPORTING_YEAR}"
_AGE_DECADES = f"if({_IS_VALID_YEAR}, ({REPORTING_YEAR} - year) / 10, NULL)"
_SCALED_MILEAGE = f"if(mileage BETWEEN 1 AND {DEFAULT_RULES.suspicious_mileage - 1}, mileage / 1e5, NULL)"
_NUMERIC_FEATURES = (
    "coalesce(decades, 0)",
    "coalesce(greatest(decades - 2.5, 0), 0)",
    "decades IS NULL",
    "coalesce(miles, 0)",
    "coalesce(log1p(miles), 0)",
    "miles IS NULL",
)


@dataclass(frozen=True)
class FairPriceModel:
    """Fitted coefficients as a SQL expression, with effects and intercepts as tables of any size."""

    attribute_effect: str
    market_level: float
    models: DataFrame
    effects: DataFrame

    def estimate(self, vehicles_df: DataFrame) -> DataFrame:
        """Add `fair_price`, which is finite and positive even for unseen or missing attributes."""
        features_df = _with_category_effects(
            _prepare_features(vehicles_df), self.effects
        )
        scored_df = with_sql_columns(
            features_df, level=coefficient_literal(self.market_level)
        )
        for keys, prior_weight in zip(HIERARCHY, HIERARCHY_PRIOR_WEIGHTS):
            keys = [f"{name}_key" for name in keys]
            group_stats_df = self.models.groupBy(*keys).agg(
                *aliased_columns(seen="sum(seen)", total="sum(total)")
            )
            smoothed_level = f"(coalesce(total, 0) + {prior_weight} * level) / (coalesce(seen, 0) + {prior_weight})"
            joined_df = skew_safe_join(scored_df, group_stats_df, keys, "left")
            scored_df = with_sql_columns(joined_df, level=smoothed_level).drop(
                "seen", "total"
            )
        price = f"exp(round(level, {DECIMALS}) + {self.attribute_effect})"
        clipped_price = f"round(least(greatest({price}, 1), 1e9), 2)"
        return scored_df.selectExpr(
            *vehicles_df.columns, f"{clipped_price} AS fair_price"
        )


def fit(vehicles_df: DataFrame) -> FairPriceModel:
    """Fit the model on `vehicles_df`, which must be non-empty and is scanned several times."""
    # Clip outliers (teaser prices, extra zeros) to the accepted range to limit their influence.
    min_price = DEFAULT_RULES.lowest_price
    max_price = DEFAULT_RULES.highest_price
    train_df = with_sql_columns(
        _prepare_features(vehicles_df),
        y=f"ln(least(greatest(listing_price, {min_price}), {max_price}))",
    )
    features = [f"double({feature})" for feature in _NUMERIC_FEATURES]

    # A category value's effect is its smoothed mean residual after regressing on age and mileage.
    _, _, residuals_df = _regress_within_models(train_df, features)
    smoothed_effect = (
        f"round(sum(residual) / (count(*) + {CATEGORY_PRIOR_WEIGHT}), {DECIMALS})"
    )
    by_value = residuals_df.unpivot(
        "residual", CATEGORICAL_FEATURES, "name", "value"
    ).groupBy("name", "value")
    effects_df = materialize(by_value.agg(*aliased_columns(effect=smoothed_effect)))

    # Refit with one coefficient per categorical feature to correct for correlation between them.
    features += [f"{name}_effect" for name in CATEGORICAL_FEATURES]
    coefficients, model_stats_df, _ = _regress_within_models(
        _with_category_effects(train_df, effects_df), features
    )
    market_level = model_stats_df.selectExpr("sum(total) / sum(seen)").first()[0]
    return FairPriceModel(
        weighted_sum(features, coefficients), market_level, model_stats_df, effects_df
    )


def predict_fair_price(vehicles_df: DataFrame, cutoff: str) -> DataFrame:
    """Train on vehicles posted before `cutoff` and score the rest; null without training data."""
    vehicles_df = materialize(vehicles_df.selectExpr("vin", *INPUT_COLUMNS))
    is_train = is_before("posting_date", cutoff)
    train_df = vehicles_df.filter(is_train)
    scoring_df = vehicles_df.filter(f"NOT {is_train}")
    if train_df.isEmpty():
        return scoring_df.selectExpr(
            "vin", "listing_price", "double(NULL) AS fair_price"
        )
    return (
        fit(train_df).estimate(scoring_df).select("vin", "listing_price", "fair_price")
    )


def _prepare_features(vehicles_df: DataFrame) -> DataFrame:
    key_exprs = {f"{name}_key": expr for name, expr in _HIERARCHY_KEYS.items()}
    return with_sql_columns(
        vehicles_df, **key_exprs, decades=_AGE_DECADES, miles=_SCALED_MILEAGE
    )


def _with_category_effects(vehicles_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Add an effect column per categorical feature, using 0 for values unseen in training."""
    for name in CATEGORICAL_FEATURES:
        lookup_df = effects_df.filter(f"name = {literal(name)}").selectExpr(
            f"value AS {name}", "effect"
        )
        joined_df = skew_safe_join(vehicles_df, lookup_df, [name], "left")
        vehicles_df = with_sql_columns(
            joined_df, **{f"{name}_effect": "coalesce(effect, 0)"}
        ).drop("effect")
    return vehicles_df


def _regress_within_models(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[Sequence[float], DataFrame, DataFrame]:
    """Fit a fixed-effects regression grouped by vehicle model.

    Return the coefficients, each model's `total` log price net of feature effects, and the
    training rows with their `residual`.
    """
    feature_exprs = {f"x{i}": feature for i, feature in enumerate(features)}
    train_df = with_sql_columns(train_df, **feature_exprs)
    keys = [f"{name}_key" for name in HIERARCHY[-1]]
    mean_exprs = {f"mean_{name}": f"avg({name})" for name in (*feature_exprs, "y")}
    means_df = materialize(
        train_df.groupBy(*keys).agg(*aliased_columns(seen="count(*)", **mean_exprs))
    )

    centred_df = with_sql_columns(
        skew_safe_join(train_df, means_df, keys), label="y - mean_y"
    )
    centred_features = [f"({name} - mean_{name})" for name in feature_exprs]
    assembled_df = centred_df.select(assemble_features(centred_features), "label")
    coefficients = (
        LinearRegression(solver="normal", regParam=0.001).fit(assembled_df).coefficients
    )

    mean_effect = weighted_sum((f"mean_{name}" for name in feature_exprs), coefficients)
    model_stats_df = means_df.selectExpr(
        *keys, "seen", f"seen * (mean_y - {mean_effect}) AS total"
    )
    return (
        coefficients,
        model_stats_df,
        with_sql_columns(
            centred_df,
            residual=f"label - {weighted_sum(centred_features, coefficients)}",
        ),
    )
