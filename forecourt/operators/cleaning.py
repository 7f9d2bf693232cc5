"""Clean raw listings and grade their data quality.

Under the default rules these steps need no shuffle and also support streaming. Rows are dropped
only for an excluded title; all other issues are flagged for review.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions import quality
from forecourt.functions.sql import isolate_codegen, with_sql_columns, aliased_columns
from forecourt.functions.text import is_blank, title_case, strip_prefix
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.scale.joins import broadcast_if_small, has_at_most_rows
from forecourt.scale.ranking import latest_per_key
from forecourt.scale.sieve import MAX_ROWS_WITHOUT_PREFILTER, prefilter_by_keys
from forecourt.sources.scratch import is_file_backed

# Maps listing columns to their source column names, where the two differ.
SOURCE_COLUMN_MAP = {
    "listing_id": "id",
    "listing_price": "price",
    "make": "manufacturer",
    "mileage": "odometer",
    "fuel_type": "fuel",
    "drivetrain": "drive",
    "exterior_color": "paint_color",
    "vehicle_condition": "condition",
    "latitude": "lat",
    "longitude": "long",
}
UPPER_CASE_COLUMNS = ("vin", "drivetrain", "state")
# Columns to title-case, with their common values. The values are only a performance hint.
TITLE_CASE_COLUMNS = {
    "make": (),
    "model": (),
    "fuel_type": ("gas", "diesel", "other", "hybrid", "electric"),
    "transmission": ("automatic", "manual", "other"),
    "exterior_color": (
        "white",
        "black",
        "silver",
        "blue",
        "red",
        "grey",
        "green",
        "brown",
    ),
    "vehicle_condition": ("good", "excellent", "like new", "fair", "new"),
    "title_status": ("clean", "rebuilt", "lien"),
    "region": (),
}


def latest_load_per_listing(raw: DataFrame) -> DataFrame:
    """Deduplicate by non-null ID, keeping the latest load. Ties go to the row that sorts last.

    For large tables that are cheap to rescan, duplicate IDs are found first to avoid shuffling
    the remaining rows.
    """
    order_by = ["loaded_at", *schemas.ADVERTISEMENT.names[1:]]
    loads = raw.filter("id IS NOT NULL").selectExpr("id", *order_by)
    if is_file_backed(loads) and not has_at_most_rows(
        loads, MAX_ROWS_WITHOUT_PREFILTER
    ):
        candidates, unique_rows = prefilter_by_keys(
            loads, loads.groupBy("id").count().filter("count > 1"), ["id"]
        )
        latest = latest_per_key(candidates, ["id"], order_by).unionByName(unique_rows)
    else:
        latest = latest_per_key(loads, ["id"], order_by)
    return latest.selectExpr(*schemas.RAW_LISTINGS.names)


def project_listings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the 18 listing columns under their standard names, pruning all other columns."""
    return raw.selectExpr(*_projection_exprs(rules))


def normalize_case(listings: DataFrame) -> DataFrame:
    """Convert code columns to uppercase and name columns to title case, without trimming.

    A make recovered from the manufacturer lookup keeps the lookup's spelling.
    """
    case_exprs = _case_normalization_exprs()
    if "matched_make" in listings.columns:
        case_exprs["make"] = f"ifnull(matched_make, {case_exprs['make']})"
    # Skip codegen isolation for title_status, since filters on it would duplicate its expression.
    isolated_columns = (name for name in TITLE_CASE_COLUMNS if name != "title_status")
    return with_sql_columns(
        listings,
        **case_exprs
        | {name: isolate_codegen(case_exprs[name]) for name in isolated_columns},
    )


def exclude_titles(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop listings with an excluded title status, which no review can make publishable."""
    return listings.filter(_has_allowed_title(rules))


def stage_excluded_title_listings(
    raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the listings that staging drops for a non-null excluded title, in staged format."""
    excluded = project_listings(raw).filter(
        quality.is_excluded_title("title_status", rules)
    )
    return normalize_case(excluded)


def select_listings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the rows and columns to stage, without normalizing case."""
    current = latest_load_per_listing(raw) if rules.latest_load_only else raw
    return exclude_titles(project_listings(current, rules), rules)


def stage_listings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Standardize the column names and casing of raw listings, and drop excluded titles."""
    return normalize_case(select_listings(raw, rules))


def build_staging_sql(source: str, rules: Rules = DEFAULT_RULES) -> str:
    """Build the SQL equivalent of `stage_listings` over table `source`, for a persistent view."""
    rules.require_off("latest_load_only")
    case_exprs = _case_normalization_exprs()
    columns = ", ".join(
        f"{case_exprs.get(name, name)} AS {name}" for name in schemas.LISTING.names
    )
    subquery = f"SELECT {', '.join(_projection_exprs(rules))} FROM {source}"
    return f"SELECT {columns} FROM ({subquery}) WHERE {_has_allowed_title(rules)}"


def _projection_exprs(rules: Rules) -> list[str]:
    exprs = {
        name: f"`{SOURCE_COLUMN_MAP.get(name, name)}`" for name in schemas.LISTING.names
    }
    if rules.normalize_vins:
        exprs["vin"] = f"trim({exprs['vin']})"
    if rules.blank_make_is_null:
        exprs["make"] = f"if({is_blank(exprs['make'])}, NULL, {exprs['make']})"
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def _case_normalization_exprs() -> dict[str, str]:
    title_case_exprs = {
        name: title_case(name, common_values)
        for name, common_values in TITLE_CASE_COLUMNS.items()
    }
    return {name: f"upper({name})" for name in UPPER_CASE_COLUMNS} | title_case_exprs


def _has_allowed_title(rules: Rules) -> str:
    is_excluded = quality.is_excluded_title("title_status", rules)
    return f"{is_excluded} IS {'NOT TRUE' if rules.keep_null_titles else 'FALSE'}"


def _first_word(text: str) -> str:
    return f"lower(substring_index({text}, ' ', 1))"


def _model_starts_with(name: str) -> str:
    return f"startswith(lower(model), concat(lower({name}), ' '))"


# A prefix match requires equal first words, so using them as the join key enables a hash join.
_FIRST_WORD_JOIN_CONDITION = (
    f"if(make IS NULL, {_first_word('model')}, NULL) = first_word"
)


def match_manufacturer(listings: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Add `matched_make` where `make` is null and `model` starts with a manufacturer and a space.

    Each listing appears once per matching lookup row, or once with null if nothing matches.
    """
    lookup = broadcast_if_small(manufacturers).selectExpr(
        "manufacturer AS matched_make", f"{_first_word('manufacturer')} AS first_word"
    )
    join_condition = F.expr(
        f"{_FIRST_WORD_JOIN_CONDITION} AND {_model_starts_with('matched_make')}"
    )
    return listings.join(lookup, join_condition, "left").drop("first_word")


def match_longest_manufacturer(
    listings: DataFrame, manufacturers: DataFrame
) -> DataFrame:
    """Like `match_manufacturer`, but trim the lookup names and keep only the longest match."""
    lookup = (
        broadcast_if_small(manufacturers)
        .selectExpr("trim(manufacturer) AS name")
        .filter("name != ''")
        .groupBy(*aliased_columns(first_word=_first_word("name")))
        .agg(
            *aliased_columns(
                longest_first="sort_array(collect_set(struct(-length(name), name))).name"
            )
        )
    )
    return with_sql_columns(
        listings.join(lookup, F.expr(_FIRST_WORD_JOIN_CONDITION), "left"),
        matched_make=f"get(filter(longest_first, name -> {_model_starts_with('name')}), 0)",
    ).drop("first_word", "longest_first")


def repair_make_model(
    listings: DataFrame, manufacturers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Move a known manufacturer prefix from `model` into a null `make`, and grade the model.

    `matched_make` identifies the repaired rows. Misspelled makes are left for review, because an
    incorrect match would be published unnoticed.
    """
    match_fn = match_longest_manufacturer if rules.clean_lookup else match_manufacturer
    model_expr = strip_prefix("model", "matched_make")
    return with_sql_columns(
        match_fn(listings, manufacturers),
        make="ifnull(make, matched_make)",
        model=model_expr,
        model_quality_status=quality.classify_model(model_expr, rules),
    )


def grade_price(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the price quality status and its reason."""
    return with_sql_columns(
        listings,
        price_quality_status=quality.classify_price("listing_price", rules),
        price_quality_reason=quality.explain_price("listing_price", rules),
    )


def grade_mileage(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the mileage quality status."""
    status_expr = quality.classify_mileage("mileage", rules.suspicious_mileage)
    return with_sql_columns(listings, mileage_quality_status=status_expr)


def flag_issues(listings: DataFrame) -> DataFrame:
    """Add a 0/1 column `has_<field>_issue` for the VIN, make, model, price and mileage."""
    flags = {
        f"has_{field}_issue": f"int({condition})"
        for field, condition in quality.ISSUES.items()
    }
    return with_sql_columns(listings, **flags)


def grade_listings(
    raw: DataFrame, manufacturers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run all cleaning steps on raw listings and return rows matching `schemas.GRADED`.

    Case normalization is the most expensive step and no rule depends on it, so it runs last,
    where Spark can skip it for filtered rows and pruned columns.
    """
    repaired = repair_make_model(select_listings(raw, rules), manufacturers, rules)
    flagged = flag_issues(grade_mileage(grade_price(repaired, rules), rules))
    return normalize_case(flagged).selectExpr(*schemas.GRADED.names)
