"""Business rules that determine which listings are published to shoppers."""

from dataclasses import dataclass

# Accepted values for review status and record resolution (how a listing entered the history).
REVIEW_STATUSES = ("pending", "approved", "updated", "rejected")
DECIDED_STATUSES = ("approved", "updated", "rejected")
RESOLUTIONS = ("automated", "approved", "updated")


@dataclass(frozen=True)
class Rules:
    """Validation thresholds, value lists and optional data repairs.

    The thresholds are deliberately wide: luxury cars and long-haul trucks are valid outliers.
    With repairs disabled, source issues propagate to the output, where the data tests detect them.
    """

    # Title statuses that permanently exclude a listing, in title case.
    excluded_titles: tuple[str, ...] = ("Missing", "Parts Only", "Salvage")
    # Placeholders for a missing model, and leading characters that indicate promotional text.
    model_placeholders: tuple[str, ...] = (
        "-",
        "--",
        "/",
        "N/A",
        "NA",
        "NONE",
        "UNKNOWN",
    )
    model_junk_starts: tuple[str, ...] = ("$", "*", "/", "(")
    # Prices within this inclusive range need no review.
    lowest_price: int = 500
    highest_price: int = 1_000_000
    # 999,999 is a common placeholder, so it is flagged initially but accepted after review.
    suspicious_mileage: int = 999_999
    suspicious_mileage_after_review: int = 1_000_000

    # Deduplicate listings by keeping the latest load, and drop rows without an ID.
    latest_load_only: bool = False
    # Keep listings with a null title status.
    keep_null_titles: bool = False
    # Trim the names in the make lookup and use only the longest match to repair a listing.
    clean_lookup: bool = False
    # Treat an empty or all-space make as null so that it can be repaired.
    blank_make_is_null: bool = False
    # Trim and uppercase VINs, including corrected ones.
    normalize_vins: bool = False
    # Use only the latest review for each listing.
    latest_review_only: bool = False
    # Sort null posting dates first when ranking a vehicle's listings.
    null_dates_first: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.lowest_price <= self.highest_price:
            raise ValueError("the accepted prices must be a range above zero")

    def require_off(self, *repairs: str) -> None:
        """Raise `ValueError` if any of `repairs`, which the caller doesn't support, is enabled."""
        if enabled := [name for name in repairs if getattr(self, name)]:
            raise ValueError(f"only a full build supports {', '.join(enabled)}")


DEFAULT_RULES = Rules()

# With these repairs enabled, the history has exactly one row per accepted listing.
STRICT_RULES = Rules(
    latest_load_only=True,
    keep_null_titles=True,
    clean_lookup=True,
    blank_make_is_null=True,
    normalize_vins=True,
    latest_review_only=True,
)
