"""Review reports: backlog, turnaround time, and ineffective or conflicting decisions."""

from pyspark.sql import DataFrame

from forecourt import schemas
from forecourt.functions.quality import BLOCKERS, HAS_ANY_ISSUE, IS_DECIDED
from forecourt.functions.sql import (
    with_sql_columns,
    case_when,
    is_in,
    literal,
    aliased_columns,
    inline_rows,
    struct,
)
from forecourt.functions.times import micros_between, week_start
from forecourt.operators.review import CORRECTABLE_FIELDS
from forecourt.rules import DECIDED_STATUSES, REVIEW_STATUSES
from forecourt.scale.joins import skew_safe_join, union_all
from forecourt.scale.quantiles import describe_by_group
from forecourt.sources.scratch import materialize

# Inclusive upper bound of each age band, in days. Anything older is 'over_90'.
AGE_BANDS = {"0_to_7": 7, "8_to_30": 30, "31_to_90": 90}

MICROS_PER_HOUR = 3_600_000_000
_UNKNOWN_STATUS = f"NOT {is_in('approval_status', REVIEW_STATUSES)}"


def _build_status_count_exprs(statuses: tuple[str, ...]) -> dict[str, str]:
    return {status: f"count_if(approval_status = '{status}')" for status in statuses}


def issue_combinations(queue: DataFrame) -> DataFrame:
    """Count audit queue rows, listings and review statuses for each combination of issue flags."""
    return queue.groupBy(*schemas.ISSUE_FLAGS.names).agg(
        *aliased_columns(
            queue_rows="count(*)",
            listings="count(DISTINCT listing_id)",
            **_build_status_count_exprs(REVIEW_STATUSES),
            other_status=f"count_if({_UNKNOWN_STATUS})",
        )
    )


def review_backlog_aging(queue: DataFrame) -> DataFrame:
    """Count undecided listings by state and age band, as of the queue's latest posting date."""
    # Each row of a listing is joined to all of its reviews, so `decided` holds for the whole listing.
    listings = queue.groupBy("listing_id", "state", "posting_date").agg(
        *aliased_columns(decided=f"bool_or({IS_DECIDED})")
    )
    is_pending = "listing_id IS NOT NULL AND NOT decided"
    daily_counts = materialize(
        listings.groupBy("state", *aliased_columns(day="date(posting_date)")).agg(
            *aliased_columns(
                waiting=f"count_if({is_pending})",
                oldest=f"min(if({is_pending}, posting_date, NULL))",
            )
        )
    )
    bands = {
        band: f"datediff(today, day) <= {max_days}"
        for band, max_days in AGE_BANDS.items()
    }
    age_band = case_when({"undated": "day IS NULL", **bands}, "over_90")
    return (
        daily_counts.filter("waiting > 0")
        .withColumn("today", daily_counts.selectExpr("max(day)").scalar())
        .groupBy("state", *aliased_columns(age_band=age_band))
        .agg(*aliased_columns(waiting="sum(waiting)", oldest_posted="min(oldest)"))
    )


def review_turnaround(queue: DataFrame) -> DataFrame:
    """Count decisions by week and status, with the median and p90 hours from posting to review."""
    decisions = (
        queue.filter(
            f"{IS_DECIDED} AND posting_date IS NOT NULL AND reviewed_at IS NOT NULL"
        )
        .select("listing_id", "approval_status", "posting_date", "reviewed_at")
        .distinct()
    )
    turnaround_hours = (
        f"{micros_between('posting_date', 'reviewed_at')} / {MICROS_PER_HOUR}"
    )
    weekly_stats = describe_by_group(
        with_sql_columns(decisions, week_start=week_start("reviewed_at")),
        ["week_start", "approval_status"],
        f"if(reviewed_at < posting_date, NULL, {turnaround_hours})",
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return weekly_stats.selectExpr(
        "week_start",
        "approval_status",
        "row_count AS decisions",
        "row_count - value_count AS backdated",
        "median_hours",
        "p90_hours",
    )


def correction_log(queue: DataFrame) -> DataFrame:
    """Return one row per value changed by an 'updated' review, and whether the build applies it."""
    changes = [
        (
            literal(name),
            f"string({name})",
            f"string(corrected_{name})",
            literal(applied),
        )
        for name in (*CORRECTABLE_FIELDS, "title_status")
        for applied in [name in CORRECTABLE_FIELDS]
    ]
    unpivot_expr = inline_rows(
        ["field_name", "old_value", "new_value", "applied"], changes
    )
    return (
        queue.filter("approval_status = 'updated'")
        .selectExpr("listing_id", "reviewed_at", unpivot_expr)
        .filter("new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value")
    )


def blocked_releases(resolved: DataFrame) -> DataFrame:
    """Return approved or corrected listings still blocked from the history, with the failed fields."""

    def build_failed_fields_expr(status: str) -> str:
        field_exprs = (
            f"if({condition}, '{field}', NULL)"
            for field, condition in BLOCKERS[status].items()
        )
        return f"concat_ws(',', {', '.join(field_exprs)})"

    failed_fields = f"if(approval_status = 'updated', {build_failed_fields_expr('updated')}, {build_failed_fields_expr('approved')})"
    return resolved.selectExpr(
        "listing_id",
        "approval_status",
        "reviewed_at",
        f"{failed_fields} AS failed_fields",
    ).filter("failed_fields != ''")


def ineffective_reviews(
    reviews: DataFrame, raw: DataFrame, graded: DataFrame
) -> DataFrame:
    """Return the reviews that the build ignores, each with the first `reason` that applies."""
    listing_flags = union_all(
        [
            raw.selectExpr("id AS listing_id", "false AS staged", "false AS flagged"),
            graded.selectExpr(
                "listing_id", "true AS staged", f"{HAS_ANY_ISSUE} AS flagged"
            ),
        ]
    )
    listings = listing_flags.groupBy("listing_id").agg(
        *aliased_columns(staged="bool_or(staged)", flagged="bool_or(flagged)")
    )
    reasons = {
        "no_listing_id": "listing_id IS NULL",
        "unknown_listing": "staged IS NULL",
        "excluded_title": "NOT staged",
        "not_flagged": "NOT flagged",
        "unknown_status": _UNKNOWN_STATUS,
    }
    return (
        skew_safe_join(reviews, listings, ["listing_id"], "left")
        .select(
            "listing_id",
            "approval_status",
            "reviewed_at",
            *aliased_columns(reason=case_when(reasons)),
        )
        .filter("reason IS NOT NULL")
    )


def conflicting_reviews(reviews: DataFrame) -> DataFrame:
    """Return listings whose review decisions have conflicting statuses or corrections."""
    decisions = reviews.filter(f"listing_id IS NOT NULL AND {IS_DECIDED}").distinct()
    corrections = struct(f"corrected_{name}" for name in CORRECTABLE_FIELDS)
    listings = decisions.groupBy("listing_id").agg(
        *aliased_columns(
            **_build_status_count_exprs(DECIDED_STATUSES),
            correction_sets=f"count(DISTINCT if(approval_status = 'updated', {corrections}, NULL))",
            last_reviewed_at="max(reviewed_at)",
        )
    )
    distinct_status_count = " + ".join(
        f"int({status} > 0)" for status in DECIDED_STATUSES
    )
    return listings.filter(f"{distinct_status_count} > 1 OR correction_sets > 1")
