"""Market segments: k-means over standardized log price, model year and mileage."""

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from forecourt.functions.quality import is_plausible_vehicle
from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.learning.linear import assemble_features
from forecourt.sources.scratch import materialize

CLUSTER_FEATURES = {
    "x": "ln(listing_price)",
    "y": "double(year)",
    "z": "double(mileage)",
}

Centroids = Sequence[Sequence[float]]


def cluster_vehicles(
    vehicles: DataFrame,
    segments: int = 8,
    min_stable_fraction: float = 0.99,
    max_spread: float = 0.3,
    attempts: int = 10,
) -> DataFrame:
    """Assign each plausible vehicle a `segment`, numbered from 0 for the cheapest.

    Centroids are refined until at least `min_stable_fraction` of the vehicles are closest to their
    own segment's mean. K-means can converge to a poor local optimum, so it restarts with a new seed
    while the within-cluster fraction of total variance exceeds `max_spread`. Some inventories cannot
    meet this threshold: after all `attempts`, the best result is returned with a warning.
    """
    output_columns = ["vin", "listing_price", "year", "mileage"]
    valid_df = materialize(
        vehicles.filter(is_plausible_vehicle()).select(*output_columns)
    )
    feature_stats = valid_df.selectExpr(
        *(
            f"array(avg({expr}), stddev_pop({expr}))"
            for expr in CLUSTER_FEATURES.values()
        )
    ).first()
    if feature_stats[0][0] is None:
        return with_sql_columns(valid_df, segment="0")
    scaled_features = {
        feature: f"({expr} - {mean!r}D) / {stddev!r}D"
        for (feature, expr), (mean, stddev) in zip(
            CLUSTER_FEATURES.items(), feature_stats
        )
        if stddev > 1e-12
    }
    scaled_df = with_sql_columns(
        valid_df, **dict.fromkeys(CLUSTER_FEATURES, "0D") | scaled_features
    )
    weighted_df = scaled_df.groupBy(*CLUSTER_FEATURES).agg(
        *aliased_columns(weight="count(*)")
    )
    points = materialize(weighted_df.sortWithinPartitions(*CLUSTER_FEATURES))

    results = []
    for seed in range(attempts):
        results.append(
            _refine_centroids(
                points, _init_centroids(points, segments, seed), min_stable_fraction
            )
        )
        # Each non-constant feature has unit variance after standardization.
        if results[-1][0] <= max_spread * len(scaled_features):
            break
    else:
        warnings.warn(
            f"no {segments} segments were found that leave {max_spread} of the spread"
        )
    _, centroids = min(results)
    return scaled_df.selectExpr(
        *output_columns, f"{_nearest_centroid(centroids)} AS segment"
    )


def _init_centroids(points: DataFrame, segments: int, seed: int) -> Centroids:
    if len(sample := points.select(*CLUSTER_FEATURES).take(segments + 1)) <= segments:
        return [list(point) for point in sample]
    kmeans = KMeans(k=segments, weightCol="weight", seed=seed, maxIter=100, tol=0.02)
    model = kmeans.fit(points.select(assemble_features(CLUSTER_FEATURES), "weight"))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: Centroids, min_stable_fraction: float
) -> tuple[float, Centroids]:
    """Iterate until enough assignments are stable; return the within-cluster variance and centroids."""
    while True:
        centroids = sorted(centroids)
        assigned_df = with_sql_columns(points, segment=_nearest_centroid(centroids))
        mean_exprs = aliased_columns(
            **{name: f"sum(weight * {name}) / sum(weight)" for name in CLUSTER_FEATURES}
        )
        means_df = assigned_df.groupBy("segment").agg(*mean_exprs)
        means_by_segment = {segment: mean for segment, *mean in means_df.collect()}
        means = [
            means_by_segment.get(segment, centroid)
            for segment, centroid in enumerate(centroids)
        ]
        distances_df = with_sql_columns(
            assigned_df, distances=_squared_distances(means)
        )
        stable_fraction, variance = distances_df.selectExpr(
            "sum(if(distances[segment] <= array_min(distances), weight, 0)) / sum(weight)",
            "sum(weight * distances[segment]) / sum(weight)",
        ).first()
        if stable_fraction >= min_stable_fraction:
            return variance, centroids
        centroids = means


def _squared_distances(centroids: Centroids) -> str:
    exprs = (
        " + ".join(f"pow({x} - {coord!r}D, 2)" for x, coord in zip(CLUSTER_FEATURES, c))
        for c in centroids
    )
    return f"array({', '.join(exprs)})"


def _nearest_centroid(centroids: Centroids) -> str:
    distances = _squared_distances(centroids)
    return f"int(array_position({distances}, array_min({distances}))) - 1"
