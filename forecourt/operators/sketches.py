"""Single-pass, bounded-memory approximate aggregations over the raw advertisements."""

import math

from pyspark.sql import DataFrame

from forecourt.functions.sql import aliased_columns
from forecourt.functions.text import normalize_key_or_null
from forecourt.functions.times import month_start
from forecourt.sources.scratch import materialize

TAIL_PER_MILLES = (500, 900, 990, 999)


def approx_tail_quantiles(raw: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate the median and upper quantiles of price and mileage per make, within `rank_error`."""
    probabilities = ", ".join(f"{per_mille / 1000}D" for per_mille in TAIL_PER_MILLES)
    accuracy = math.ceil(1 / rank_error)
    values = raw.selectExpr(
        f"{normalize_key_or_null('manufacturer')} AS make", "price", "odometer"
    )
    quantiles = (
        values.unpivot("make", ["price", "odometer"], "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("make", "column_name")
        .agg(
            *aliased_columns(
                value_count="count(*)",
                estimates=f"percentile_approx(value, array({probabilities}), {accuracy})",
            )
        )
    )
    per_milles = ", ".join(map(str, TAIL_PER_MILLES))
    return quantiles.selectExpr(
        "*",
        f"explode(map_from_arrays(array({per_milles}), estimates)) AS (per_mille, estimate)",
    ).select("make", "column_name", "per_mille", "value_count", "estimate")


def build_vehicle_sketches(raw: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Count listings and build a HyperLogLog sketch of their VINs per state and posting month.

    At the default precision a sketch takes at most 32 KiB and has a standard error of 0.6%.
    """
    listings = raw.selectExpr(
        "upper(state) AS state",
        f"{month_start('posting_date')} AS month_start",
        f"{normalize_key_or_null('vin')} AS vin",
    ).filter("month_start IS NOT NULL AND vin IS NOT NULL")
    return listings.groupBy("state", "month_start").agg(
        *aliased_columns(
            listings="count(*)", vins=f"hll_sketch_agg(vin, {precision_bits})"
        )
    )


def combine_vehicle_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches across loads to estimate distinct vehicles by month, by state and overall."""
    combined = sketches.rollup("state", "month_start").agg(
        *aliased_columns(
            grain="CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'state' ELSE 'all' END",
            listings="sum(listings)",
            vehicles="hll_sketch_estimate(hll_union_agg(vins, true))",
        )
    )
    return combined.select("grain", "state", "month_start", "listings", "vehicles")


def approx_frequent_vins(
    raw: DataFrame, min_share: float = 0.0005, error: float = 0.0001, mergers: int = 256
) -> DataFrame:
    """Find VINs in at least `min_share` of the listings, such as placeholders and mass postings.

    Counts are off by at most `error` times the total, so a VIN just below the threshold may be
    reported too. Each task builds one frequent-items sketch; `mergers` tasks merge these.
    """
    # A sketch tracking k items over n rows has an error below 3.5 * n / k. Errors are additive
    # across sketches of disjoint rows, so the bound also holds for the summed counts.
    max_items_tracked = math.ceil(3.5 / error)
    vins = raw.selectExpr(
        f"{normalize_key_or_null('vin')} AS vin",
        f"spark_partition_id() % {mergers} AS merger",
    ).filter("vin IS NOT NULL")
    sketches = vins.groupBy("merger").agg(
        *aliased_columns(
            seen="count(*)",
            frequent=f"approx_top_k(vin, {max_items_tracked}, {max_items_tracked})",
        )
    )
    # A null sentinel item holds the exact row count, so one aggregation gives counts and total.
    with_total = "array_append(frequent, struct(string(NULL) AS item, seen AS count))"
    counts = materialize(
        sketches.selectExpr(f"inline({with_total})")
        .groupBy(*aliased_columns(vin="item"))
        .agg(*aliased_columns(listings="sum(count)"))
    )
    total = counts.filter("vin IS NULL").selectExpr("sum(listings)").scalar()
    return counts.withColumn("total_listings", total).filter(
        f"vin IS NOT NULL AND listings >= {min_share - error} * total_listings"
    )
