"""Per-vehicle analytics over the listing history.

These are observations of advertised prices, not confirmed price changes: sellers repost, and
dealers list the same car in several places at once. Placeholder VINs can heavily skew the history,
so window calculations use `with_window_measures`, which splits skewed groups across tasks.
"""

from pyspark.sql import DataFrame

from forecourt.functions.sql import (
    with_sql_columns,
    aliased_columns,
    inline_rows,
    struct,
)
from forecourt.functions.text import normalize_key_or_null
from forecourt.functions.times import hours_interval, month_start
from forecourt.operators.inventory import LISTING_ORDER, listing_order
from forecourt.scale.nearby import count_within_time_window
from forecourt.scale.ordered import ROW_NUMBER, Running, Shift, with_window_measures
from forecourt.scale.ranking import latest_per_key, build_mode_expr
from forecourt.sources.scratch import materialize

_PRICE_ORDER = listing_order(["listing_price"])
_HAS_POSTING_DATE = "posting_date IS NOT NULL"


def vin_price_summary(history: DataFrame) -> DataFrame:
    """Return the listing count and the average, min, max, first and latest price per VIN."""
    return history.groupBy("vin").agg(
        *aliased_columns(
            listing_count="count(*)",
            avg_price="avg(listing_price)",
            min_price="min(listing_price)",
            max_price="max(listing_price)",
            first_price=f"min({struct(_PRICE_ORDER)}).listing_price",
            latest_price=f"max({struct(_PRICE_ORDER)}).listing_price",
            first_posted="min(posting_date)",
            last_posted="max(posting_date)",
        )
    )


def vin_price_timeline(history: DataFrame) -> DataFrame:
    """Number each VIN's prices chronologically and add the previous price and price change."""
    timeline = with_window_measures(
        history.selectExpr("vin", *_PRICE_ORDER),
        ["vin"],
        _PRICE_ORDER,
        observation_no=ROW_NUMBER,
        previous_price=Shift("listing_price", -1),
    )
    return timeline.selectExpr(
        "vin",
        "observation_no",
        "listing_id",
        "posting_date",
        "listing_price",
        "previous_price",
        "listing_price - previous_price AS price_change",
    )


def inventory_with_history(history: DataFrame) -> DataFrame:
    """Rank each VIN's listings newest first and attach its current listing to every row.

    The current listing is the first row in the window, so no join is needed.
    """
    ranked = with_window_measures(
        history,
        ["vin"],
        LISTING_ORDER,
        descending=True,
        listing_rank=ROW_NUMBER,
        shown=Running("first", "struct(make, model, listing_id, listing_price)"),
    )
    return ranked.selectExpr(
        "vin",
        "listing_rank",
        "shown.make",
        "shown.model",
        "shown.listing_id AS current_listing_id",
        "shown.listing_price AS current_price",
        "listing_id",
        "listing_price",
        "mileage",
        "posting_date",
        "region",
        "record_resolution",
    )


def alternating_prices(history: DataFrame, within_hours: int = 168) -> DataFrame:
    """Find VINs with an A-B-A price pattern in `within_hours`, a sign of concurrent listings."""
    lagged_prices = with_window_measures(
        history.filter(_HAS_POSTING_DATE).distinct().selectExpr("vin", *_PRICE_ORDER),
        ["vin"],
        _PRICE_ORDER,
        middle_price=Shift("listing_price", -1),
        opening_price=Shift("listing_price", -2),
        opened=Shift("posting_date", -2),
    )
    alternations = lagged_prices.filter(
        "listing_price = opening_price AND listing_price != middle_price"
        f" AND posting_date <= opened + {hours_interval(within_hours)}"
    )
    return alternations.groupBy("vin").agg(
        *aliased_columns(
            alternations="count(*)",
            low_price="min(least(listing_price, middle_price))",
            high_price="max(greatest(listing_price, middle_price))",
            first_posted="min(opened)",
            last_posted="max(posting_date)",
        )
    )


def inventory_validity_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods for each VIN's last known good listing. `valid_to` is exclusive."""
    order_by = listing_order(["mileage"])
    listings = history.filter(_HAS_POSTING_DATE).selectExpr("vin", *order_by)
    periods = with_window_measures(
        listings, ["vin"], order_by, valid_to=Shift("posting_date", 1)
    )
    # When listings share a timestamp, all but the last have a zero-length period and are dropped.
    return periods.filter("valid_to IS DISTINCT FROM posting_date").selectExpr(
        "vin",
        "posting_date AS valid_from",
        "valid_to",
        "listing_id",
        "listing_price",
        "mileage",
        "valid_to IS NULL AS is_current",
    )


def inventory_month_end(history: DataFrame) -> DataFrame:
    """Return each state's month-end inventory size and average price for every posting month.

    A listing emits a +1 delta for its state when it becomes current and a -1 when it is superseded.
    Running totals of the deltas give each snapshot without exploding vehicles by month.
    Both windows have at most one row per month in each partition, which bounds their size.
    """
    with_month = with_sql_columns(
        history.filter(_HAS_POSTING_DATE), month=month_start("posting_date")
    )
    monthly_latest = with_sql_columns(
        latest_per_key(with_month, ["vin", "month"], listing_order(["state"])),
        price="CAST(listing_price AS DECIMAL(28, 2))",
        is_new="lag(month) OVER (PARTITION BY vin ORDER BY month) IS NULL",
        replaced="lead(month) OVER (PARTITION BY vin ORDER BY month)",
    )
    delta_rows = [
        ("month", "1", "price", "is_new"),
        ("replaced", "-1", "-price", "false"),
    ]
    deltas = materialize(
        monthly_latest.selectExpr(
            "state", inline_rows(["month", "step", "price", "is_new"], delta_rows)
        )
        .filter("month IS NOT NULL")
        .groupBy("state", "month")
        .agg(
            *aliased_columns(
                step="sum(step)", price="sum(price)", arrivals="count_if(is_new)"
            )
        )
    )
    window_spec = "PARTITION BY state ORDER BY month"
    running_totals = with_sql_columns(
        deltas,
        vehicles=f"sum(step) OVER ({window_spec})",
        price_total=f"sum(price) OVER ({window_spec})",
        next_change=f"lead(month) OVER ({window_spec})",
    ).withColumn("months", deltas.selectExpr("collect_set(month)").scalar())
    return (
        with_sql_columns(
            running_totals.filter("vehicles > 0"), month_start="explode(months)"
        )
        .filter(
            "month_start >= month AND (next_change IS NULL OR month_start < next_change)"
        )
        .selectExpr(
            "month_start",
            "state",
            "vehicles",
            "if(month_start = month, arrivals, 0) AS new_vehicles",
            "double(price_total) / vehicles AS avg_price",
        )
    )


def syndicated_listings(history: DataFrame, within_hours: int = 24) -> DataFrame:
    """Find listings whose VIN was also posted in other regions within `within_hours`.

    `copies` is the total count in the time window minus the same-region count, which avoids
    generating pairs of listings.
    """
    columns = ["vin", "listing_id", "posting_date", "region"]
    window_counts = count_within_time_window(
        history.select(*columns).dropna().distinct(),
        "posting_date",
        within_hours,
        anywhere=["vin"],
        same_region=["vin", "region"],
    )
    return window_counts.selectExpr(
        *columns, "anywhere - same_region AS copies"
    ).filter("copies > 0")


def odometer_rollbacks(history: DataFrame, tolerance: int = 1000) -> DataFrame:
    """Find odometer readings more than `tolerance` miles below an earlier one for the same VIN."""
    readings = (
        history.filter(_HAS_POSTING_DATE)
        .groupBy("vin", "posting_date", "mileage")
        .agg(*aliased_columns(listing_id="max(listing_id)"))
    )
    # Timestamp ties sort by ascending mileage, so a higher running max must be from an earlier time.
    with_running_max = with_window_measures(
        readings,
        ["vin"],
        ["posting_date", "mileage"],
        earlier_mileage=Running("max", "mileage"),
    )
    with_miles_lost = with_sql_columns(
        with_running_max, miles_lost="earlier_mileage - mileage"
    )
    return with_miles_lost.filter(f"miles_lost > {tolerance}")


def vin_attribute_conflicts(history: DataFrame) -> DataFrame:
    """Find VINs with conflicting makes or model years, which the inventory shows as one vehicle."""
    counts = (
        with_sql_columns(history, make=normalize_key_or_null("make"))
        .groupingSets([["vin", "make"], ["vin", "year"]], "vin", "make", "year")
        .agg(*aliased_columns(count="count(*)", by_make="grouping(make) = 0"))
    )
    vin_stats = counts.groupBy("vin").agg(
        *aliased_columns(
            listing_count="sum(if(by_make, count, 0))",
            makes="count(make)",
            years="count(year)",
            top_make=build_mode_expr("make", "count"),
            top_make_rows="max(if(make IS NULL, 0, count))",
        )
    )
    return vin_stats.filter("makes > 1 OR years > 1")
