"""Batch evaluation of saved searches, using hash joins to avoid a cross join with the inventory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from forecourt.functions import geo
from forecourt.functions.sql import all_of, with_sql_columns, literal
from forecourt.functions.text import normalize_key
from forecourt.operators.financing import (
    FITS_BUDGET,
    filter_valid_scenarios,
    with_payment,
)
from forecourt.scale.joins import broadcast_if_small
from forecourt.scale.ranking import top_per_key

EXACT_FILTERS = ("make", "model", "state")
RANGE_FILTERS = {
    "min_price": "listing_price >=",
    "max_price": "listing_price <=",
    "max_mileage": "mileage <=",
}

# Grid cell edge lengths for radius searches. The largest exceeds the Earth's diameter.
GRID_CELLS_KM = (16, 64, 256, 1024, 4096, 16384)


def filter_inventory(vehicles: DataFrame, **filters: str | int | None) -> DataFrame:
    """Return the vehicles matching a single search, e.g. `make="ford", max_price=9000`.

    This is a plain filter, so range predicates push down to the Parquet scan of a stored inventory.
    """
    for name, value in filters.items():
        if name in EXACT_FILTERS:
            condition = f"{normalize_key(name)} = {normalize_key(literal(value))}"
        elif name in RANGE_FILTERS:
            condition = f"{RANGE_FILTERS[name]} {literal(value)}"
        else:
            raise TypeError(f"a search has no filter {name}")
        if value is not None:
            vehicles = vehicles.filter(condition)
    return vehicles


def _cross_join_search_values(
    vehicles: DataFrame, searches: DataFrame, column: str
) -> DataFrame:
    """Replicate each vehicle per distinct value of the low-cardinality `column` in `searches`."""
    return vehicles.withColumn(
        column, explode(searches.agg(collect_set(column)).scalar())
    )


def _match_searches(vehicles: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each vehicle to every search whose filters it satisfies.

    A search's `pattern` is a bitmask of the exact filters it sets. Each vehicle is replicated per
    pattern in use, with the join keys outside that pattern set to the empty string.
    """
    bits = {name: 1 << i for i, name in enumerate(EXACT_FILTERS)}
    keyed_searches = with_sql_columns(
        searches,
        pattern=" + ".join(
            f"if({name} IS NULL, 0, {bit})" for name, bit in bits.items()
        ),
        **{f"{name}_key": f"coalesce({normalize_key(name)}, '')" for name in bits},
    ).drop(*EXACT_FILTERS, "latitude", "longitude")
    keyed_vehicles = with_sql_columns(
        vehicles, **{f"{name}_key": normalize_key(name) for name in bits}
    )
    replicated_vehicles = with_sql_columns(
        _cross_join_search_values(keyed_vehicles, keyed_searches, "pattern"),
        **{
            f"{name}_key": f"if(pattern & {bit} = 0, '', {name}_key)"
            for name, bit in bits.items()
        },
    )
    join_keys = ["pattern", *(f"{name}_key" for name in bits)]
    in_range = all_of(
        f"{name} IS NULL OR {comparison} {name}"
        for name, comparison in RANGE_FILTERS.items()
    )
    return replicated_vehicles.join(
        broadcast_if_small(keyed_searches), join_keys
    ).filter(in_range)


def search_inventory(vehicles: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the vehicles matching each search's make, model, state, price and mileage filters.

    String comparisons ignore case and surrounding spaces; a null filter matches everything.
    """
    output_columns = [
        "vin",
        "listing_id",
        "make",
        "model",
        "year",
        "listing_price",
        "mileage",
        "state",
    ]
    return _match_searches(vehicles, searches).select("search_id", *output_columns)


def shopper_shortlist(
    vehicles: DataFrame, searches: DataFrame, scenarios: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each search's newest matching vehicles, within its financing scenario's budget if set."""
    searches_with_scenarios = searches.join(
        filter_valid_scenarios(scenarios), "scenario_id", "left"
    )
    candidates = (
        with_payment(_match_searches(vehicles, searches_with_scenarios))
        .filter(f"scenario_id IS NULL OR {FITS_BUDGET}")
        .select(
            "search_id", "vin", "year", "mileage", "listing_price", "monthly_payment"
        )
    )
    order_by = ["year DESC NULLS LAST", "mileage", "listing_price", "vin"]
    return top_per_key(candidates, ["search_id"], order_by, limit).select(
        "search_id",
        "place",
        "vin",
        "year",
        "mileage",
        "listing_price",
        "monthly_payment",
    )


def nearby_inventory(vehicles: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the vehicles within each search's `radius_km`, with their great-circle distance.

    This is a spatial join on a multi-resolution 3D grid. Each search uses the smallest cell size
    covering its radius; distances are computed only within the cells it overlaps (27 at most).
    """
    cell_sizes = f"array({', '.join(map(str, GRID_CELLS_KM))})"
    position = geo.to_cartesian_km()
    cell_keys = ["cell_km", *position]
    # A chord is never longer than its great-circle arc; add one metre for floating-point error.
    padded_radius = f"least(radius_km, {2 * geo.EARTH_RADIUS_KM}) + 0.001"
    valid_searches = searches.filter(
        f"{geo.is_valid_coordinate()} AND radius_km >= 0 AND NOT isnan(radius_km)"
    )
    cell_size = f"array_min(filter({cell_sizes}, size -> size >= {padded_radius}))"
    search_cells = with_sql_columns(valid_searches, cell_km=cell_size)
    for axis, centre in position.items():
        min_cell, max_cell = (
            f"floor(({centre} {sign} ({padded_radius})) / cell_km)" for sign in "-+"
        )
        search_cells = with_sql_columns(
            search_cells, **{axis: f"explode(sequence({min_cell}, {max_cell}))"}
        )
    search_cells = search_cells.selectExpr(
        "search_id",
        "radius_km",
        "latitude AS from_lat",
        "longitude AS from_long",
        *cell_keys,
    )

    vehicle_positions = with_sql_columns(
        vehicles.filter(geo.is_valid_coordinate()), **position
    )
    vehicle_cells = with_sql_columns(
        _cross_join_search_values(vehicle_positions, search_cells, "cell_km"),
        **{axis: f"floor({axis} / cell_km)" for axis in position},
    )
    candidates = with_sql_columns(
        vehicle_cells.join(broadcast_if_small(search_cells), cell_keys),
        distance_km=geo.distance_km("from_lat", "from_long", "latitude", "longitude"),
    )
    return candidates.filter("distance_km <= radius_km").select(
        "search_id", "vin", "listing_id", "listing_price", "distance_km"
    )
