"""Entity resolution: cluster listings that refer to the same physical vehicle."""

from pyspark.sql import DataFrame

from forecourt.functions.digests import fingerprint
from forecourt.functions.sql import aliased_columns, inline_rows
from forecourt.functions.text import normalize_key
from forecourt.scale.components import connected_components
from forecourt.scale.joins import skew_safe_join
from forecourt.sources.scratch import materialize_and_clean_up, materialize


def vehicle_identity_clusters(
    raw: DataFrame, reviews: DataFrame, max_years: int = 5
) -> DataFrame:
    """Cluster listing IDs that are transitively linked by shared VINs, corrected VINs or photos.

    A VIN or photo whose listings span more than `max_years` distinct model years is treated as a
    placeholder or stock photo and ignored. The cluster ID is the cluster's smallest listing ID.
    """
    ads = raw.filter("id IS NOT NULL")
    # Keeping max_years + 1 years is enough to disqualify all of a listing's identifiers.
    years_expr = f"slice(sort_array(collect_set(year)), 1, {max_years + 1})"
    listing_years = materialize(
        ads.groupBy("id").agg(*aliased_columns(years=years_expr))
    )

    members = materialize_and_clean_up(
        raw.sparkSession,
        lambda: connected_components(
            _build_identity_edges(ads, reviews, listing_years, max_years)
        ),
    )
    clusters = members.groupBy("component").agg(
        *aliased_columns(cluster_id="min(node)", cluster_size="count(*)")
    )
    assignments = skew_safe_join(members, clusters, ["component"]).withColumnRenamed(
        "node", "id"
    )
    return listing_years.join(assignments, "id", "left").selectExpr(
        "id AS listing_id",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _build_identity_edges(
    ads: DataFrame, reviews: DataFrame, listing_years: DataFrame, max_years: int
) -> DataFrame:
    """Link each listing to the smallest ID sharing a valid VIN or photo, avoiding all-pairs edges."""
    identifier_rows = [("false", normalize_key("vin")), ("true", "image_url")]
    raw_identifiers = ads.selectExpr(
        "id", inline_rows(["is_photo", "value"], identifier_rows)
    )
    corrected_vins = reviews.filter("approval_status = 'updated'").selectExpr(
        "listing_id AS id",
        "false AS is_photo",
        f"{normalize_key('corrected_vin')} AS value",
    )
    # Hash the join key: image URLs are long and share prefixes, so they are slow to shuffle and sort.
    key_exprs = fingerprint(["is_photo", "value"])
    listing_keys = (
        raw_identifiers.unionByName(corrected_vins)
        .filter("value != ''")
        .select("id", *aliased_columns(**key_exprs))
    )
    keys_with_years = materialize(skew_safe_join(listing_keys, listing_years, ["id"]))
    valid_keys = (
        keys_with_years.selectExpr("id", *key_exprs, "explode_outer(years) AS year")
        .groupBy(*key_exprs)
        .agg(
            *aliased_columns(
                first_id="min(id)",
                last_id="max(id)",
                year_count="size(collect_set(year))",
            )
        )
        .filter(f"first_id < last_id AND year_count <= {max_years}")
    )
    matches = skew_safe_join(keys_with_years, valid_keys, list(key_exprs))
    return matches.filter("id != first_id").selectExpr("id AS a", "first_id AS b")
