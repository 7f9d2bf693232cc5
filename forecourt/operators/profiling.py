"""Exact source data profiles for validating loads and tuning thresholds."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from forecourt.functions.quality import HAS_ANY_ISSUE, ISSUES
from forecourt.functions.sql import (
    with_sql_columns,
    is_in,
    literal,
    aliased_columns,
    inline_rows,
)
from forecourt.functions.text import is_blank
from forecourt.scale.joins import union_all
from forecourt.scale.quantiles import describe_by_group

TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# The comparison each rule uses to flag a listing, and the candidate cutoffs to evaluate.
CUTOFF_PREDICATES = {
    "price_low": "listing_price <",
    "price_high": "listing_price >",
    "mileage_high": "mileage >=",
}
CANDIDATE_CUTOFFS = {
    "price_low": (100, 500, 1000),
    "price_high": (100_000, 250_000, 1_000_000),
    "mileage_high": (300_000, 500_000, 999_999, 1_000_000),
}


def _fill_missing_profile_rows(
    profile: DataFrame, key_column: str, names: Sequence[str]
) -> DataFrame:
    """Ensure `profile` has a row for each of `names`, even if the input was empty."""
    name_literals = ", ".join(map(literal, names))
    expected_keys = profile.sparkSession.sql(
        f"SELECT explode(array({name_literals})) AS {key_column}"
    )
    return expected_keys.join(profile, key_column, "left")


def profile_tails(
    listings: DataFrame, columns: Sequence[str] = ("listing_price", "mileage")
) -> DataFrame:
    """Compute the null count, min, max and exact upper quantiles of each numeric column."""
    unpivoted = listings.unpivot([], list(columns), "column_name", "value")
    profile = describe_by_group(unpivoted, ["column_name"], "value", TAIL_QUANTILES)
    return _fill_missing_profile_rows(profile, "column_name", columns).selectExpr(
        "column_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(row_count - value_count, 0) AS null_count",
        "min_value",
        "max_value",
        *TAIL_QUANTILES,
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, distinct and blank counts and the maximum string length for every column.

    Each column is read once. Grouping by both column and value distributes the work by value
    rather than by column.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    profile = union_all(
        _profile_same_type_columns(df, names, is_text=dtype == "string")
        for dtype, names in columns_by_type.items()
    )
    count_columns = ["row_count", "null_count", "distinct_count", "blank_count"]
    return with_sql_columns(
        _fill_missing_profile_rows(profile, "column_name", df.columns).fillna(
            0, count_columns
        ),
        blank_count=f"if({is_in('column_name', columns_by_type['string'])}, blank_count, NULL)",
    )


def _profile_same_type_columns(
    df: DataFrame, columns: list[str], is_text: bool
) -> DataFrame:
    group_exprs = {"value": "value", "length": "int(NULL)", "blank": "false"}
    if is_text:
        # Hash long strings to reduce shuffle size. Digests are longer than any unhashed string,
        # so the two cannot collide.
        group_exprs = {
            "value": "if(octet_length(value) < 64, value, sha2(value, 256))",
            "length": "char_length(value)",
            "blank": "trim(value) = ''",
        }
    unpivoted = df.unpivot([], columns, "column_name", "value")
    value_counts = unpivoted.groupBy(
        "column_name", *aliased_columns(**group_exprs)
    ).count()
    return value_counts.groupBy("column_name").agg(
        *aliased_columns(
            row_count="sum(count)",
            null_count="sum(if(value IS NULL, count, 0))",
            distinct_count="count(value)",
            blank_count="sum(if(blank, count, 0))",
            max_length="bigint(max(length))",
        )
    )


def threshold_sensitivity(
    staged: DataFrame, cutoffs: Mapping[str, Sequence[int]] = CANDIDATE_CUTOFFS
) -> DataFrame:
    """For each cutoff, count the flagged listings and the vehicles with every listing flagged."""
    candidates = [
        (rule, cutoff) for rule, values in cutoffs.items() for cutoff in values
    ]
    count_exprs = {
        f"flagged_{i}": f"count_if({CUTOFF_PREDICATES[rule]} {cutoff})"
        for i, (rule, cutoff) in enumerate(candidates)
    }
    per_vehicle = staged.groupBy("vin").agg(
        *aliased_columns(listings="count(*)", **count_exprs)
    )
    has_vin = f"NOT {is_blank('vin')}"
    totals = per_vehicle.selectExpr(
        *(f"coalesce(sum({name}), 0) AS rows_{name}" for name in count_exprs),
        *(
            f"count_if({name} = listings AND {has_vin}) AS lost_{name}"
            for name in count_exprs
        ),
    )
    output_rows = [
        (literal(rule), f"{cutoff}L", f"rows_{name}", f"lost_{name}")
        for name, (rule, cutoff) in zip(count_exprs, candidates)
    ]
    return totals.selectExpr(
        inline_rows(
            ["rule_name", "threshold", "flagged_rows", "vehicles_lost"], output_rows
        )
    )


def quality_rollup(graded: DataFrame) -> DataFrame:
    """Count each type of data quality issue by region, by state and overall."""
    count_exprs = {
        "listings": "count(*)",
        **{f"{field}_issues": f"sum(has_{field}_issue)" for field in ISSUES},
        "flagged": f"count_if({HAS_ANY_ISSUE})",
    }
    per_region = graded.groupBy("state", "region").agg(*aliased_columns(**count_exprs))
    rolled_up = per_region.rollup("state", "region").agg(
        *aliased_columns(
            grain="CASE grouping_id() WHEN 0 THEN 'region' WHEN 1 THEN 'state' ELSE 'all' END",
            **{name: f"sum({name})" for name in count_exprs},
        )
    )
    return rolled_up.selectExpr(
        "grain", "state", "region", *count_exprs, "flagged / listings AS flagged_share"
    )


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each dataset's row count, distinct listing ID and VIN counts, and price total.

    Datasets are aggregated separately so that Spark can reuse results across views of the same rows.
    """
    return union_all(
        listings.selectExpr(
            f"{literal(name)} AS dataset",
            "count(*) AS row_count",
            "count(DISTINCT listing_id) AS listing_ids",
            "count(DISTINCT vin) AS vins",
            "coalesce(sum(listing_price), 0) AS price_total",
        )
        for name, listings in datasets.items()
    )


def build_data_dictionary(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """List each dataset's columns with their position, data type, row count and null count."""

    def describe_columns(dataset_name: str, df: DataFrame) -> DataFrame:
        null_counts = (f"count_if({name} IS NULL) AS {name}" for name in df.columns)
        output_rows = (
            (
                literal(dataset_name),
                literal(name),
                str(position),
                literal(dtype),
                "_rows",
                name,
            )
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        )
        output_columns = (
            "dataset",
            "column_name",
            "column_no",
            "data_type",
            "row_count",
            "null_count",
        )
        return df.selectExpr("count(*) AS _rows", *null_counts).selectExpr(
            inline_rows(output_columns, output_rows)
        )

    return union_all(describe_columns(name, df) for name, df in datasets.items())
