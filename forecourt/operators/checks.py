"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.functions.digests import fingerprint
from forecourt.functions.geo import is_valid_coordinate
from forecourt.functions.sql import (
    any_of,
    with_sql_columns,
    is_in,
    literal,
    aliased_columns,
    inline_rows,
    struct,
)
from forecourt.operators.inventory import (
    HISTORY_COLUMNS,
    consumer_inventory,
    listing_order,
)
from forecourt.rules import DEFAULT_RULES, RESOLUTIONS, Rules
from forecourt.scale.joins import union_all
from forecourt.scale.sieve import prefilter_by_keys

REQUIRED_COLUMNS = {
    "stage_listings": ("listing_id",),
    "listing_fact": (
        "listing_id",
        "listing_price",
        "vin",
        "make",
        "mileage",
        "record_resolution",
    ),
    "consumer_inventory": ("listing_id", "listing_price"),
}

_HAS_NONPOSITIVE_PRICE = "listing_price <= 0"
_HAS_INVALID_COORDINATES = f"NOT {is_valid_coordinate()}"


def check_unique(
    df: DataFrame, column: str, key_source: DataFrame | None = None
) -> DataFrame:
    """Return duplicate non-null values with their `occurrences` and distinct rows (`variants`).

    Duplicate keys are found first so that only their rows are compared. `key_source` is an optional
    table that is cheaper to scan for them. It must contain each value at least as often as `df`.
    """
    key_counts = (df if key_source is None else key_source).groupBy(column).count()
    candidates = df.join(
        key_counts.filter("count > 1").select(column), column, "left_semi"
    )
    variant_counts = candidates.groupBy(
        column, *aliased_columns(**fingerprint(df.columns))
    ).count()
    key_stats = variant_counts.groupBy(column).agg(
        *aliased_columns(occurrences="sum(count)", variants="count(*)")
    )
    return key_stats.filter("occurrences > 1")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with the null column named in `column_name`."""
    null_name_exprs = ", ".join(
        f"if({name} IS NULL, {literal(name)}, NULL)" for name in columns
    )
    rows_with_nulls = df.filter(any_of(f"{name} IS NULL" for name in columns))
    return with_sql_columns(
        rows_with_nulls, column_name=f"explode(array({null_name_exprs}))"
    ).filter("column_name IS NOT NULL")


def check_accepted_values(
    df: DataFrame, column: str, values: Iterable[str]
) -> DataFrame:
    """Return each non-null `bad_value` not in `values`, with `column_name` and `occurrences`."""
    invalid_counts = df.filter(f"NOT {is_in(column, values)}").groupBy(column).count()
    return invalid_counts.selectExpr(
        f"{literal(column)} AS column_name",
        f"{column} AS bad_value",
        "count AS occurrences",
    )


def check_positive_price(listings: DataFrame) -> DataFrame:
    """Return listings with a zero or negative price."""
    return listings.filter(_HAS_NONPOSITIVE_PRICE).select("listing_id", "listing_price")


def check_coordinates(vehicles: DataFrame) -> DataFrame:
    """Return vehicles with an invalid latitude or longitude. Null coordinates pass."""
    return vehicles.filter(_HAS_INVALID_COORDINATES).select(
        "vin", "listing_id", "latitude", "longitude"
    )


def check_excluded_titles(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return listings with an excluded `title_status`. Expects title-cased values."""
    excluded = listings.filter(is_in("title_status", rules.excluded_titles))
    return excluded.select("listing_id", "title_status")


def union_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union the findings from several datasets, tagging each row with its `dataset` name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS dataset", "*")
        for name, df in findings.items()
    )


@dataclass(frozen=True)
class DataTest:
    """A dataset test. Rows matching `violation` fail; if it is unset, `column` must be unique."""

    dataset: str
    name: str
    column: str
    violation: str | None = None


def standard_tests(rules: Rules = DEFAULT_RULES) -> list[DataTest]:
    """Return the 16 tests that every build should pass."""
    unknown_resolution = f"NOT {is_in('record_resolution', RESOLUTIONS)}"
    excluded_title = is_in("title_status", rules.excluded_titles)
    return [
        *(DataTest(dataset, "unique", "listing_id") for dataset in REQUIRED_COLUMNS),
        *(
            DataTest(dataset, "not_null", column, f"{column} IS NULL")
            for dataset, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ),
        DataTest("stage_listings", "excluded_title", "title_status", excluded_title),
        DataTest(
            "listing_fact", "accepted_values", "record_resolution", unknown_resolution
        ),
        DataTest(
            "consumer_inventory", "positive", "listing_price", _HAS_NONPOSITIVE_PRICE
        ),
        DataTest(
            "consumer_inventory", "in_range", "coordinates", _HAS_INVALID_COORDINATES
        ),
    ]


def extra_inventory_tests(rules: Rules = DEFAULT_RULES) -> list[DataTest]:
    """Return two additional consumer inventory tests: unique VINs and no excluded titles."""
    excluded_title = is_in("title_status", rules.excluded_titles)
    return [
        DataTest("consumer_inventory", "unique", "vin"),
        DataTest(
            "consumer_inventory", "excluded_title", "title_status", excluded_title
        ),
    ]


def data_test_report(
    datasets: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row per test with its number of `violations` and whether it `passed`.

    Each dataset is scanned once per uniqueness test. Row-level tests share the first scan.
    """
    reports = []
    for name in dict.fromkeys(test.dataset for test in tests):
        uniqueness_tests = [
            test for test in tests if test.dataset == name and not test.violation
        ]
        row_tests = [test for test in tests if test.dataset == name and test.violation]
        batches = [
            uniqueness_tests[:1] + row_tests,
            *([test] for test in uniqueness_tests[1:]),
        ]
        reports += [_run_in_one_pass(datasets[name], batch) for batch in batches]
    return with_sql_columns(union_all(reports), passed="violations = 0")


def check_latest(
    history: DataFrame, vehicles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each `vin` whose rows in `vehicles` aren't exactly its one latest `history` record.

    Most VINs are verified by fingerprint, so full rows are shuffled only for the remainder.
    """
    unverified_vins = _find_unverified_latest_vins(history, vehicles, rules)
    history, vehicles = (
        prefilter_by_keys(df, unverified_vins, ["vin"]).candidates
        for df in (history, vehicles)
    )
    listing_expr = f"{struct(HISTORY_COLUMNS)} AS listing"
    expected = consumer_inventory(history, rules).selectExpr(
        "vin", listing_expr, "true AS due"
    )
    combined = expected.union(vehicles.selectExpr("vin", listing_expr, "false"))
    is_match = "count(*) = 2 AND bool_or(due) AND min(listing) <=> max(listing)"
    return (
        combined.groupBy("vin")
        .agg(*aliased_columns(sound=is_match))
        .filter("NOT sound")
        .select("vin")
    )


def published_test_report(
    datasets: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report on the standard and extra tests, plus a check for corrupt or stale inventory."""
    stale_vins = check_latest(
        datasets["listing_fact"], datasets["consumer_inventory"], rules
    )
    latest_test = DataTest("consumer_inventory", "latest", "vin", "true")
    report = data_test_report(
        datasets, standard_tests(rules) + extra_inventory_tests(rules)
    )
    return report.union(
        data_test_report({latest_test.dataset: stale_vins}, [latest_test])
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every test in a `data_test_report` passed."""
    return report.filter("NOT passed").isEmpty()


def _find_unverified_latest_vins(
    history: DataFrame, vehicles: DataFrame, rules: Rules
) -> DataFrame:
    """Return the VINs that can't be verified by fingerprint alone.

    A VIN is verified if it has one inventory row and that row matches the history record that is
    unambiguously the latest by posting date and listing ID.
    """
    first_hash, second_hash = fingerprint(HISTORY_COLUMNS).values()
    null_date_order = ["posting_date IS NULL"] if rules.null_dates_first else []
    order_by = [*null_date_order, *listing_order(["listing_id"])]
    hashes = [f"{first_hash} AS first", f"{second_hash} AS second"]
    # If different rows tie for latest, the max hash and max bitwise complement pick different rows.
    ranked = history.selectExpr(
        "vin",
        f"{struct([*order_by, *hashes])} AS due",
        f"{struct([*order_by, f'~{first_hash} AS first'])} AS mirrored",
    )
    inventory_hashes = vehicles.selectExpr("vin", f"{struct(hashes)} AS shown")
    is_verified = (
        "count(shown) = 1 AND max(due).first = ~max(mirrored).first"
        " AND max(due).first = max(shown).first AND max(due).second = max(shown).second"
    )
    results = (
        union_all([ranked, inventory_hashes], fill_missing=True)
        .groupBy("vin")
        .agg(*aliased_columns(plain=is_verified))
    )
    return results.filter("plain IS NOT TRUE").select("vin")


def _run_in_one_pass(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    count_exprs = {
        f"test_{index}": (
            f"count_if({test.violation})"
            if test.violation
            else f"bigint(count({test.column}) > 1)"
        )
        for index, test in enumerate(tests)
    }
    grouped = df.groupBy(*(test.column for test in tests if not test.violation))
    totals = grouped.agg(*aliased_columns(**count_exprs)).selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs)
    )
    report_rows = [
        (literal(test.dataset), literal(test.name), literal(test.column), name)
        for name, test in zip(count_exprs, tests)
    ]
    return totals.selectExpr(
        inline_rows(["dataset", "test_name", "column_name", "violations"], report_rows)
    )
