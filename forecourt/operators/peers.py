"""Compare each vehicle's price with the prices of similar vehicles."""

from pyspark.sql import DataFrame

from forecourt.functions.quality import REPORTING_YEAR, is_plausible_vehicle
from forecourt.functions.sql import (
    with_sql_columns,
    case_when,
    aliased_columns,
    inline_rows,
)
from forecourt.functions.text import normalize_key
from forecourt.scale.joins import skew_safe_join, broadcast_if_small
from forecourt.scale.ordered import Shift, with_window_measures
from forecourt.scale.quantiles import describe_by_group
from forecourt.scale.ranking import top_per_key
from forecourt.sources.scratch import materialize


def _with_name_keys(vehicles: DataFrame) -> DataFrame:
    return with_sql_columns(
        vehicles, make=normalize_key("make"), model=normalize_key("model")
    )


def comparable_vehicles(vehicles: DataFrame, k: int = 3) -> DataFrame:
    """Find each vehicle's `k` nearest neighbours by mileage within its make, model and year.

    Ties are broken by lowest VIN, so only the first `k` + 1 vehicles at each mileage and the
    nearest `k` mileages on either side can match. This bounds the number of candidates per
    vehicle regardless of group size.
    """
    group_keys = ["make", "model", "year"]
    join_keys = [*group_keys, "mileage"]
    eligible = (
        _with_name_keys(vehicles)
        .select("vin", "listing_price", *join_keys)
        .dropna(subset=join_keys)
    )
    eligible = materialize(eligible)
    mileage_groups = (
        top_per_key(eligible, join_keys, ["vin"], k + 1)
        .groupBy(*join_keys)
        .agg(*aliased_columns(here="collect_list(struct(vin, mileage, listing_price))"))
    )
    offsets = [offset for offset in range(-k, k + 1) if offset]
    shifts = {f"beside_{i}": Shift("here", offset) for i, offset in enumerate(offsets)}
    candidates = with_window_measures(
        mileage_groups, group_keys, ["mileage"], **shifts
    ).selectExpr(
        *join_keys,
        f"concat(here, {', '.join(f'ifnull({name}, array())' for name in shifts)}) AS near",
    )
    gaps_expr = """transform(
        filter(near, peer -> peer.vin != vin),
        peer -> struct(abs(peer.mileage - mileage) AS mileage_gap, peer.vin AS peer_vin,
                       peer.listing_price - listing_price AS price_gap))"""
    return (
        skew_safe_join(eligible, candidates, join_keys)
        .selectExpr(
            "vin",
            f"posexplode(slice(sort_array({gaps_expr}), 1, {k})) AS (position, peer)",
        )
        .selectExpr(
            "vin",
            "position + 1 AS place",
            "peer.peer_vin",
            "peer.mileage_gap",
            "peer.price_gap",
        )
    )


def peer_price_outliers(
    vehicles: DataFrame, factor: float = 4, min_peers: int = 5
) -> DataFrame:
    """Find prices over `factor` times above or below the median for their make and five-year band."""
    keys = ["make", "band"]
    banded = materialize(
        vehicles.filter("year IS NOT NULL").selectExpr(
            "vin",
            f"{normalize_key('make')} AS make",
            "year",
            "listing_price",
            "floor(year / 5) AS band",
        )
    )
    peer_stats = (
        describe_by_group(banded, keys, "listing_price", {"median_price": 0.5})
        .selectExpr(*keys, "row_count AS peers", "median_price")
        .filter(f"peers >= {min_peers}")
    )
    outlier_conditions = {
        "high": f"listing_price > median_price * {factor}",
        "low": f"listing_price < median_price / {factor}",
    }
    with_medians = skew_safe_join(
        banded, broadcast_if_small(materialize(peer_stats)), keys
    )
    classified = with_sql_columns(with_medians, direction=case_when(outlier_conditions))
    return classified.filter("direction IS NOT NULL").drop("band")


def depreciation_by_model(
    vehicles: DataFrame, as_of_year: int = REPORTING_YEAR, min_vehicles: int = 10
) -> DataFrame:
    """Fit a least-squares regression of log price on age and mileage per make and per model.

    The closed-form solution needs only means and covariances, so one aggregation covers all fits.
    Groups are excluded if age or mileage is constant, or if the two are nearly collinear.
    """
    keys = ["grain", "make", "model"]
    observations = _with_name_keys(
        vehicles.filter(is_plausible_vehicle(as_of_year))
    ).selectExpr(
        "ln(listing_price) AS price",
        f"double({as_of_year} - year) AS age",
        "mileage / 10000 AS miles",
        inline_rows(keys, [("'make'", "make", "NULL"), ("'model'", "make", "model")]),
    )
    moments = observations.groupBy(*keys).agg(
        *aliased_columns(
            vehicles="count(*)",
            varies="min(age) < max(age) AND min(miles) < max(miles)",
            **{f"mean_{name}": f"avg({name})" for name in ("price", "age", "miles")},
            age_age="var_pop(age)",
            miles_miles="var_pop(miles)",
            age_miles="covar_pop(age, miles)",
            age_price="covar_pop(age, price)",
            miles_price="covar_pop(miles, price)",
        )
    )
    solvable = moments.filter(
        f"vehicles >= {min_vehicles} AND varies"
        " AND age_miles * age_miles < 0.99 * age_age * miles_miles"
    )
    determinant = "(age_age * miles_miles - age_miles * age_miles)"
    fitted = with_sql_columns(
        solvable,
        per_year=f"(age_price * miles_miles - miles_price * age_miles) / {determinant}",
        per_10k=f"(miles_price * age_age - age_price * age_miles) / {determinant}",
    )
    return fitted.selectExpr(
        *keys,
        "vehicles",
        "exp(mean_price - per_year * mean_age - per_10k * mean_miles) AS new_price",
        "exp(per_year) AS factor_per_year",
        "exp(per_10k) AS factor_per_10k_miles",
    )
