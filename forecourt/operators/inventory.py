"""Build the accepted listing history and the consumer inventory derived from it."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from forecourt import schemas
from forecourt.functions.quality import is_eligible
from forecourt.functions.sql import any_of, with_sql_columns
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.scale.ordered import ROW_NUMBER, with_window_measures
from forecourt.scale.ranking import latest_per_key

HISTORY_COLUMNS = tuple(schemas.ACCEPTED_LISTING.names)
REVIEW_ROUTES = ("updated", "approved")

# Sort order for a vehicle's listings: oldest to newest, nulls first. The columns after the ID are
# tie-breakers that keep results deterministic regardless of input row order.
LISTING_ORDER = (
    "posting_date",
    *(name for name in HISTORY_COLUMNS if name not in ("posting_date", "vin")),
)


def listing_order(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the shortest prefix of `LISTING_ORDER` that gives deterministic values for `columns`.

    Rows that tie on this prefix have the same values in `columns`, so the remaining sort columns
    do not need to be read, case-normalized or shuffled.
    """
    last_index = max(
        (LISTING_ORDER.index(name) for name in columns if name != "vin"), default=0
    )
    return LISTING_ORDER[: last_index + 1]


def filter_auto_accepted(graded: DataFrame) -> DataFrame:
    """Return the listings that are accepted automatically, regardless of any reviews."""
    return graded.filter(is_eligible("automated"))


def release(resolved: DataFrame, routes: Iterable[str] = REVIEW_ROUTES) -> DataFrame:
    """Return the resolved listings that meet the eligibility rules for their review status."""
    predicates = (
        f"approval_status = '{route}' AND {is_eligible(route)}" for route in routes
    )
    return resolved.filter(any_of(predicates))


def tag_resolution(listings: DataFrame, resolution_expr: str) -> DataFrame:
    """Select the listing columns and add `resolution_expr` as `record_resolution`."""
    return listings.selectExpr(
        *schemas.LISTING.names, f"{resolution_expr} AS record_resolution"
    )


def automated_history(graded: DataFrame) -> DataFrame:
    """Return the history rows for automatically accepted listings."""
    return tag_resolution(filter_auto_accepted(graded), "'automated'")


def reviewed_history(
    resolved: DataFrame, routes: Iterable[str] = REVIEW_ROUTES
) -> DataFrame:
    """Return the history rows for listings accepted through review."""
    return tag_resolution(release(resolved, routes), "approval_status")


def listing_fact(graded: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return all accepted listings, keeping duplicate VINs as separate price observations."""
    return automated_history(graded).unionByName(reviewed_history(resolved))


def consumer_inventory(
    history: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """Return the latest accepted listing per vehicle. Selecting fewer `columns` is cheaper.

    Only accepted listings are considered, so a newer invalid listing never replaces a valid one.
    """
    order_by = listing_order(columns)
    if rules.null_dates_first:
        history = with_sql_columns(history, undated="posting_date IS NULL")
        order_by = ("undated", *order_by)
    return latest_per_key(history, ["vin"], order_by).selectExpr(*columns)


def rank_listings(history: DataFrame) -> DataFrame:
    """Add `listing_rank`, which numbers each vehicle's listings from newest to oldest."""
    return with_window_measures(
        history, ["vin"], LISTING_ORDER, descending=True, listing_rank=ROW_NUMBER
    )
