"""Helpers for building MLlib feature vectors and SQL scoring expressions for linear models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import expr

# Floating-point sums across partitions vary slightly between runs. Fitted values are rounded to
# this many decimals to keep scores reproducible.
DECIMALS = 6


def assemble_features(features: Iterable[str]) -> Column:
    """Assemble the `features` expressions into an MLlib vector column."""
    elements = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(expr(f"array({elements})")).alias("features")


def coefficient_literal(value: float) -> str:
    """Format a fitted coefficient as a SQL double literal."""
    return f"({value:.{DECIMALS}f}D)"


def weighted_sum(features: Iterable[str], weights: Iterable[float]) -> str:
    """Build the dot product of the `features` expressions and the fitted `weights`."""
    terms = (
        f"{coefficient_literal(weight)} * {feature}"
        for feature, weight in zip(features, weights, strict=True)
    )
    return f"({' + '.join(terms)})"
