"""Build the audit queue and apply manual review decisions to its listings."""

from pyspark.sql import DataFrame

from forecourt import schemas
from forecourt.functions import quality
from forecourt.functions.sql import with_sql_columns
from forecourt.functions.text import normalize_key
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.scale.hot_keys import skew_safe_left_join
from forecourt.scale.joins import skew_safe_join
from forecourt.scale.ranking import latest_per_key

# The fields that a review can change. A corrected title is recorded but never applied.
CORRECTABLE_FIELDS = ("vin", "make", "model", "listing_price", "mileage")

# Sort order for reviews: oldest to newest, nulls first. The other columns are tie-breakers.
REVIEW_ORDER = ("reviewed_at", *schemas.REVIEWS.names[1:-1])


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each listing, with its values unchanged."""
    latest_reviews = latest_per_key(
        reviews.filter("listing_id IS NOT NULL"), ["listing_id"], REVIEW_ORDER
    )
    return latest_reviews.selectExpr(*schemas.REVIEWS.names)


def with_default_status(reviews: DataFrame) -> DataFrame:
    """Default a missing approval status to 'pending'."""
    return with_sql_columns(
        reviews, approval_status=quality.default_review_status("approval_status")
    )


def latest_review_per_listing(reviews: DataFrame) -> DataFrame:
    """Deduplicate the append-only review table to the current decision for each listing."""
    return with_default_status(get_latest_reviews(reviews))


def filter_flagged(graded: DataFrame) -> DataFrame:
    """Return the listings with at least one data quality issue."""
    return graded.filter(quality.HAS_ANY_ISSUE)


def join_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join listings to reviews: one row per review, or one 'pending' row if there are none."""
    return with_default_status(skew_safe_left_join(listings, reviews, ["listing_id"]))


def _get_effective_reviews(reviews: DataFrame, rules: Rules) -> DataFrame:
    if rules.latest_review_only:
        reviews = get_latest_reviews(reviews)
    if rules.normalize_vins:
        reviews = with_sql_columns(
            reviews, corrected_vin=normalize_key("corrected_vin")
        )
    return reviews


def audit_queue(
    graded: DataFrame, reviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all flagged listings, decided or not, with their issue flags and reviews.

    Clean listings are dropped before the join, so they are never shuffled and their reviews have
    no effect.
    """
    return join_reviews(filter_flagged(graded), _get_effective_reviews(reviews, rules))


def decided_queue(
    graded: DataFrame, reviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the approved, updated and rejected audit queue rows, using a cheaper inner join."""
    decisions = _get_effective_reviews(reviews, rules).filter(quality.IS_DECIDED)
    has_id = "listing_id IS NOT NULL"
    return skew_safe_join(
        filter_flagged(graded).filter(has_id), decisions.filter(has_id), ["listing_id"]
    )


def quarantine_rejected(queue: DataFrame) -> DataFrame:
    """Return the rejected queue rows, which are retained so that each exclusion can be traced."""
    return queue.filter("approval_status = 'rejected'")


def filter_releasable(queue: DataFrame) -> DataFrame:
    """Return the queue rows that a reviewer approved or updated."""
    return queue.filter("approval_status IN ('approved', 'updated')")


def apply_corrections(queue: DataFrame) -> DataFrame:
    """Overwrite fields in 'updated' rows with their non-null corrections, applied verbatim."""
    correction_exprs = {
        field: f"coalesce(if(approval_status = 'updated', corrected_{field}, NULL), {field})"
        for field in CORRECTABLE_FIELDS
    }
    return with_sql_columns(queue, **correction_exprs)


def resolve_reviews(queue: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply review corrections and revalidate the listings so that no edit bypasses the rules."""
    status_exprs = {
        "model": quality.classify_model("model", rules),
        "price": quality.classify_price("listing_price", rules),
        "mileage": quality.classify_mileage(
            "mileage", rules.suspicious_mileage_after_review
        ),
    }
    return apply_corrections(filter_releasable(queue)).selectExpr(
        *schemas.LISTING.names,
        "approval_status",
        "review_notes",
        "reviewed_at",
        *(
            f"{expr} AS resolved_{field}_quality_status"
            for field, expr in status_exprs.items()
        ),
    )
