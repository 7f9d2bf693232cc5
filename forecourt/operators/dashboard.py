"""Inventory aggregates for the dashboard's filters, drill-downs and map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.geo import is_valid_coordinate
from forecourt.functions.sql import (
    with_sql_columns,
    literal,
    aliased_columns,
    inline_rows,
)
from forecourt.functions.text import normalize_key, normalize_key_or_null
from forecourt.scale.quantiles import describe_by_group
from forecourt.scale.ranking import build_mode_expr

FACETS = (
    "make",
    "year",
    "fuel_type",
    "transmission",
    "drivetrain",
    "exterior_color",
    "vehicle_condition",
    "title_status",
    "state",
)


def inventory_facets(vehicles: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Return the vehicle count and price range for each value of each facet."""
    facet_rows = [(literal(facet), f"string({facet})") for facet in facets]
    raw_value_stats = (
        vehicles.selectExpr(
            "listing_price", inline_rows(["facet", "spelling"], facet_rows)
        )
        .groupBy("facet", "spelling")
        .agg(
            *aliased_columns(
                vehicles="count(*)", low="min(listing_price)", high="max(listing_price)"
            )
        )
    )
    return raw_value_stats.groupBy(
        "facet", *aliased_columns(facet_value=normalize_key_or_null("spelling"))
    ).agg(
        *aliased_columns(
            vehicles="sum(vehicles)", min_price="min(low)", max_price="max(high)"
        )
    )


def inventory_price_rollup(vehicles: DataFrame) -> DataFrame:
    """Roll up price and mileage statistics by make, model and model year, with a grand total."""
    keys = ["grain", "make", "model", "year"]
    grains = [
        ("'year'", "make", "model", "year"),
        ("'model'", "make", "model", "NULL"),
        ("'make'", "make", "NULL", "NULL"),
        ("'all'", "NULL", "NULL", "NULL"),
    ]
    normalized = with_sql_columns(
        vehicles, make=normalize_key("make"), model=normalize_key("model")
    )
    group_stats = describe_by_group(
        normalized.selectExpr("listing_price", "mileage", inline_rows(keys, grains)),
        keys,
        "listing_price",
        {"median_price": 0.5},
        price_total=("sum", "double(listing_price)"),
        mileage_total=("sum", "double(mileage)"),
    )
    return group_stats.selectExpr(
        *keys,
        "row_count AS vehicles",
        "min_value AS min_price",
        "max_value AS max_price",
        "price_total / row_count AS avg_price",
        "median_price",
        "mileage_total / row_count AS avg_mileage",
    )


def inventory_map_cells(
    vehicles: DataFrame, resolutions: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Return the vehicle count, average price and most common make per map grid cell.

    One grid is computed for each of `resolutions`, given in cells per degree.
    """
    exploded = with_sql_columns(
        with_sql_columns(
            vehicles.filter(is_valid_coordinate()), make=normalize_key("make")
        ),
        cells_per_degree=f"explode(array({', '.join(map(str, resolutions))}))",
    )
    cell_columns = aliased_columns(
        cell_y="int(floor(latitude * cells_per_degree))",
        cell_x="int(floor(longitude * cells_per_degree))",
    )
    make_stats = exploded.groupBy("cells_per_degree", *cell_columns, "make").agg(
        *aliased_columns(count="count(*)", price_total="sum(double(listing_price))")
    )
    return make_stats.groupBy("cells_per_degree", "cell_y", "cell_x").agg(
        *aliased_columns(
            vehicles="sum(count)",
            avg_price="sum(price_total) / sum(count)",
            top_make=build_mode_expr("make", "count"),
        )
    )
