"""Suggestions for reviewers: likely makes, models, VINs and review outcomes."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.learning import missing_make, review_outcome
from forecourt.operators import identity, model_names, suggestions
from forecourt.plans.datasets import Datasets


def unresolved_make_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model prefixes of listings still missing a make as candidates for the make lookup."""
    datasets = Datasets.read(spark, data_dir)
    return suggestions.unresolved_make_prefixes(
        datasets.graded, datasets.stage_listings
    )


def misspelled_make_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known make for model text that appears to start with a misspelling of it."""
    datasets = Datasets.read(spark, data_dir)
    return suggestions.misspelled_make_suggestions(
        datasets.graded, datasets.manufacturers
    )


def missing_vin_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing VINs from listings that appear to describe the same vehicle."""
    return suggestions.find_missing_vin_candidates(
        Datasets.read(spark, data_dir).graded
    )


def coordinate_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a location for inventory vehicles with missing, swapped or invalid coordinates."""
    return suggestions.suggest_coordinates(
        Datasets.read(spark, data_dir).consumer_inventory
    )


def vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into physical vehicles by shared VINs and photos."""
    datasets = Datasets.read(spark, data_dir)
    return identity.vehicle_identity_clusters(
        datasets.raw_listings, datasets.listing_reviews
    )


def canonical_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each make's free-text models to canonical model names."""
    return model_names.canonical_model_names(Datasets.read(spark, data_dir).graded)


def learn_missing_make(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Predict the make from the model text, training on listings posted before `cutoff`."""
    return missing_make.predict_missing_make(
        Datasets.read(spark, data_dir).stage_listings, cutoff
    )


def learn_review_outcome(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Predict rejection probability per flagged listing, training on decisions before `cutoff`."""
    datasets = Datasets.read(spark, data_dir)
    return review_outcome.predict_review_outcome(
        datasets.graded, datasets.listing_reviews, cutoff
    )
