"""Data quality statuses and eligibility rules, shared by batch and streaming jobs."""

import re

from forecourt.functions.sql import all_of, any_of, case_when, is_in, literal
from forecourt.functions.text import is_blank
from forecourt.rules import DECIDED_STATUSES, DEFAULT_RULES, Rules

# Valid model year range for market statistics. Vehicle age is relative to REPORTING_YEAR.
MIN_MODEL_YEAR = 1950
REPORTING_YEAR = 2025

# The reason shown in the audit queue for each failing price status.
PRICE_REASONS = {
    "missing": "Listing price is missing",
    "invalid_nonpositive": "Price is zero or negative",
    "suspiciously_low": "Price is below consumer inventory threshold",
    "suspiciously_high": "Price exceeds plausible marketplace threshold",
}


def is_excluded_title(title: str, rules: Rules = DEFAULT_RULES) -> str:
    """Check whether a title is excluded (case-insensitive, untrimmed). Null input returns null."""
    return is_in(
        f"lower({title})", (excluded.lower() for excluded in rules.excluded_titles)
    )


def _quality_status(pass_condition: str, failure_conditions: dict[str, str]) -> str:
    """Return 'accepted' or the first matching status. `failure_conditions` must be exhaustive.

    Most jobs only check whether a value passes, and this form lets Spark prune the other conditions.
    """
    *statuses, default_status = failure_conditions
    failure_status = case_when(
        {status: failure_conditions[status] for status in statuses},
        default=default_status,
    )
    return f"if({pass_condition}, 'accepted', {failure_status})"


def _price_failure_conditions(price: str, rules: Rules) -> dict[str, str]:
    return {
        "missing": f"isnull({price})",
        "invalid_nonpositive": f"{price} <= 0",
        "suspiciously_low": f"{price} < {rules.lowest_price}",
        "suspiciously_high": f"{price} > {rules.highest_price}",
    }


def classify_price(price: str, rules: Rules = DEFAULT_RULES) -> str:
    """Classify a price as 'accepted' or one of the keys of `PRICE_REASONS`."""
    pass_condition = (
        f"{price} >= {rules.lowest_price} AND {price} <= {rules.highest_price}"
    )
    return _quality_status(pass_condition, _price_failure_conditions(price, rules))


def explain_price(price: str, rules: Rules = DEFAULT_RULES) -> str:
    """Return the reason a price fails validation, or null if it is accepted."""
    failure_conditions = _price_failure_conditions(price, rules)
    return case_when(
        {
            PRICE_REASONS[status]: condition
            for status, condition in failure_conditions.items()
        }
    )


def classify_mileage(
    mileage: str, threshold: int = DEFAULT_RULES.suspicious_mileage
) -> str:
    """Classify an odometer reading as 'missing', 'invalid', 'suspicious' or 'accepted'."""
    failure_conditions = {
        "missing": f"isnull({mileage})",
        "invalid": f"{mileage} < 0",
        "suspicious": f"{mileage} >= {threshold}",
    }
    return _quality_status(
        f"{mileage} >= 0 AND {mileage} < {threshold}", failure_conditions
    )


def classify_model(model: str, rules: Rules = DEFAULT_RULES) -> str:
    """Classify a model name as 'missing', 'invalid' (placeholder or promo text) or 'accepted'."""
    promo_patterns = [re.escape(prefix) for prefix in rules.model_junk_starts]
    placeholder_patterns = [
        re.escape(text) + r" *\z" for text in ("", *rules.model_placeholders)
    ]
    pattern = f"(?iu)^ *(?:{'|'.join(promo_patterns + placeholder_patterns)})"
    is_invalid = f"{model} RLIKE {literal(pattern)}"
    return _quality_status(
        f"NOT {is_invalid}", {"missing": is_blank(model), "invalid": is_invalid}
    )


def is_not_accepted(status: str) -> str:
    """Check whether a quality status is anything other than 'accepted'."""
    return f"({status} != 'accepted')"


# Per-field conditions that send a classified listing to the audit queue.
ISSUES = {
    "vin": is_blank("vin"),
    "make": is_blank("make"),
    "model": is_not_accepted("model_quality_status"),
    "price": is_not_accepted("price_quality_status"),
    "mileage": is_not_accepted("mileage_quality_status"),
}
HAS_ANY_ISSUE = any_of(f"has_{field}_issue = 1" for field in ISSUES)
IS_DECIDED = is_in("approval_status", DECIDED_STATUSES)

# Conditions that exclude a listing from the history, by route and field. No route rejects a blank,
# non-null make, so such a listing is both queued for audit and accepted. Approval overrides
# suspicious values but not unusable ones.
_IDENTITY_BLOCKERS = {"vin": is_blank("vin"), "make": "isnull(make)"}
BLOCKERS = {
    "automated": {
        **{field: f"(has_{field}_issue = 1)" for field in ISSUES},
        "make": "(has_make_issue = 1 AND isnull(make))",
    },
    "updated": {
        **_IDENTITY_BLOCKERS,
        "model": is_not_accepted("resolved_model_quality_status"),
        "price": is_not_accepted("resolved_price_quality_status"),
        "mileage": is_not_accepted("resolved_mileage_quality_status"),
    },
    "approved": {
        **_IDENTITY_BLOCKERS,
        "model": is_blank("model"),
        "price": "coalesce(listing_price <= 0, true)",
        "mileage": "coalesce(mileage < 0, true)",
    },
}


def is_eligible(route: str) -> str:
    """Check that a listing has no blockers on `route`: 'automated', 'updated' or 'approved'."""
    return all_of(f"NOT {blocker}" for blocker in BLOCKERS[route].values())


def is_plausible_vehicle(
    as_of_year: int = REPORTING_YEAR, rules: Rules = DEFAULT_RULES
) -> str:
    """Check whether year, price and mileage are within the ranges used for statistical fitting."""
    return (
        f"year BETWEEN {MIN_MODEL_YEAR} AND {as_of_year}"
        f" AND listing_price BETWEEN {rules.lowest_price} AND {rules.highest_price}"
        f" AND mileage < {rules.suspicious_mileage}"
    )


def default_review_status(status: str) -> str:
    """Default a null review status to 'pending'."""
    return f"ifnull({status}, 'pending')"
