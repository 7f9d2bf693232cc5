"""Reconciliation reports on listings included in and excluded from the consumer inventory."""

from pyspark.sql import DataFrame

from forecourt.functions.quality import is_excluded_title
from forecourt.functions.sql import (
    with_sql_columns,
    case_when,
    literal,
    aliased_columns,
)
from forecourt.functions.text import normalize_key
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.scale.joins import skew_safe_join, union_all, anti_join
from forecourt.scale.ranking import top_per_key

# Listing dispositions in priority order. If a listing's rows have several, the first applies.
DISPOSITIONS = (
    "in_inventory",
    "in_history",
    "rejected",
    "blocked",
    "pending",
    "unknown_status",
    "excluded_title",
)


def listing_disposition(
    raw: DataFrame, queue: DataFrame, history: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Assign a final disposition to every listing ID so that all listings are accounted for.

    Each dataset contributes a candidate disposition, and one aggregation picks the highest priority.
    """
    status_conditions = {
        "rejected": "approval_status = 'rejected'",
        "blocked": "approval_status IN ('approved', 'updated')",
        "pending": "approval_status = 'pending'",
    }
    sources = [
        (raw.selectExpr("id AS listing_id"), "'excluded_title'"),
        (queue, case_when(status_conditions, "unknown_status")),
        (history, "'in_history'"),
        (vehicles, "'in_inventory'"),
    ]
    priorities = f"array({', '.join(map(literal, DISPOSITIONS))})"
    candidates = union_all(
        df.selectExpr(
            "listing_id", f"array_position({priorities}, {disposition}) AS rank"
        )
        for df, disposition in sources
    )
    dispositions = candidates.groupBy("listing_id").agg(
        *aliased_columns(
            disposition=f"element_at({priorities}, int(min(rank)))",
            raw_rows=f"count_if(rank = array_position({priorities}, 'excluded_title'))",
            fact_rows=f"count_if(rank = array_position({priorities}, 'in_history'))",
        )
    )
    return dispositions.filter("listing_id IS NOT NULL")


def held_back_vehicles(
    queue: DataFrame, history: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Find vehicles that are stale or missing in the inventory while newer listings are queued."""
    queued = (
        queue.filter(
            "has_vin_issue = 0 AND posting_date IS NOT NULL AND listing_id IS NOT NULL"
        )
        .groupBy("vin", "listing_id")
        .agg(*aliased_columns(posted="max(posting_date)"))
    )
    unreleased = anti_join(queued, history, ["listing_id"])
    published = vehicles.selectExpr(
        "vin",
        "'stale' AS effect",
        "listing_id AS shown_listing_id",
        "listing_price AS shown_price",
        "posting_date AS shown_posted",
    )
    newer_listings = skew_safe_join(unreleased, published, ["vin"], "left").filter(
        "shown_posted < posted IS NOT FALSE"
    )
    return (
        newer_listings.fillna({"effect": "absent"})
        .groupBy(*published.columns)
        .agg(
            *aliased_columns(held_listings="count(*)", newest_held_posted="max(posted)")
        )
    )


def excluded_title_leaks(
    vehicles: DataFrame,
    raw: DataFrame,
    reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find inventory vehicles that have an excluded title status in another listing or a review."""
    excluded_listing_counts = (
        raw.filter(is_excluded_title("trim(title_status)", rules))
        .groupBy(*aliased_columns(vin_key=normalize_key("vin")))
        .agg(*aliased_columns(bad_ads="count(*)"))
    )
    excluded_review_counts = (
        reviews.filter(is_excluded_title("trim(corrected_title_status)", rules))
        .filter("listing_id IS NOT NULL")
        .groupBy("listing_id")
        .agg(*aliased_columns(bad_reviews="count(*)"))
    )
    with_counts = skew_safe_join(
        with_sql_columns(vehicles, vin_key=normalize_key("vin")),
        excluded_listing_counts,
        ["vin_key"],
        "left",
    )
    return (
        skew_safe_join(with_counts, excluded_review_counts, ["listing_id"], "left")
        .filter("bad_ads > 0 OR bad_reviews > 0")
        .select("vin", "listing_id", "title_status", "bad_ads", "bad_reviews")
        .fillna(0, ["bad_ads", "bad_reviews"])
    )


def spot_check_sample(vehicles: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Draw a sample stratified by state and record resolution, weighted to the full inventory.

    Vehicles are selected by VIN hash, so the sample is deterministic and stable across builds.
    """
    stratum_keys = ["state", "record_resolution"]
    stratum_sizes = vehicles.groupBy(*stratum_keys).agg(
        *aliased_columns(stratum_size="count(*)")
    )
    hashed = vehicles.selectExpr(
        "vin", "listing_id", *stratum_keys, "sha2(vin, 256) AS lot"
    )
    return skew_safe_join(
        top_per_key(hashed, stratum_keys, ["lot"], per_stratum),
        stratum_sizes,
        stratum_keys,
    ).selectExpr(
        "vin",
        "listing_id",
        *stratum_keys,
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
