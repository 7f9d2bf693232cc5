"""Compute a monthly asking price index from vehicles that were listed more than once.

This is the repeat-sales regression of Bailey, Muth and Nourse (1963). Comparing each vehicle only
with itself controls for changes in the mix of listed vehicles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt import schemas
from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.functions.times import month_start
from forecourt.operators.inventory import listing_order
from forecourt.scale.ordered import Shift, with_window_measures
from forecourt.sources.stored import create_empty_df

MAX_ITERATIONS_PER_MONTH = 1000
# Covers all month pairs in 160 years, which is about 50 MB to collect to the driver.
MAX_MONTH_PAIRS = 2_000_000
PRICE_INDEX = schemas.schema(
    month_start=schemas.DATE, pairs=schemas.LONG, price_index=schemas.DOUBLE
)


def aggregate_month_pairs(history: DataFrame) -> DataFrame:
    """Count consecutive listing pairs and sum their log price changes for each pair of months.

    Price ratios outside [0.5, 2] are excluded, as they suggest a different offer rather than a
    market move.
    """
    order_by = listing_order(["listing_price"])
    dated_listings = history.filter("posting_date IS NOT NULL").selectExpr(
        "vin", *order_by
    )
    listing_pairs = with_window_measures(
        with_sql_columns(dated_listings, later=month_start("posting_date")),
        ["vin"],
        order_by,
        earlier=Shift("later", -1),
        earlier_price=Shift("listing_price", -1),
    )
    price_ratio = "try_divide(listing_price, earlier_price)"
    return (
        listing_pairs.filter(f"earlier != later AND {price_ratio} BETWEEN 0.5 AND 2")
        .groupBy("earlier", "later")
        .agg(*aliased_columns(pairs="count(*)", log_change=f"sum(ln({price_ratio}))"))
    )


def repeat_listing_price_index(history: DataFrame) -> DataFrame:
    """Compute the price index for every month connected to the first month, which has index 1.

    Spark aggregates the history to one row per month pair. The number of pairs is bounded by the
    date range regardless of listing volume, so the regression is solved on the driver.
    """
    month_pairs = aggregate_month_pairs(history).limit(MAX_MONTH_PAIRS + 1).toArrow()
    if month_pairs.num_rows > MAX_MONTH_PAIRS:
        raise ValueError(
            "the posting dates span too many months; filter out the impossible ones"
        )
    if month_pairs.num_rows == 0:
        return create_empty_df(history.sparkSession, PRICE_INDEX)
    pair_counts = month_pairs["pairs"].to_numpy()
    log_changes = month_pairs["log_change"].to_numpy()
    endpoints = np.append(
        month_pairs["earlier"].to_numpy(), month_pairs["later"].to_numpy()
    )
    months, month_indices = np.unique(endpoints, return_inverse=True)
    earlier, later = month_indices.reshape(2, -1)

    log_levels = _solve_log_price_levels(earlier, later, pair_counts, log_changes)
    pairs_per_month = np.bincount(month_indices, np.tile(pair_counts, 2)).astype(
        np.int64
    )
    index_table = pa.table(
        [months, pairs_per_month, np.exp(log_levels - log_levels[0])],
        names=PRICE_INDEX.names,
    )
    connected_months = index_table.filter(
        _find_months_connected_to_first(earlier, later)
    )
    return history.sparkSession.createDataFrame(connected_months, PRICE_INDEX)


def _solve_log_price_levels(
    earlier: np.ndarray,
    later: np.ndarray,
    pair_counts: np.ndarray,
    log_changes: np.ndarray,
) -> np.ndarray:
    """Solve for each month's log price level, up to an additive constant.

    Uses matrix-free conjugate gradients on the normal equations, so outlier dates from other
    centuries add negligible cost.
    """
    num_months = later.max() + 1

    def net_inflow(edge_values: np.ndarray) -> np.ndarray:
        return np.bincount(later, edge_values, num_months) - np.bincount(
            earlier, edge_values, num_months
        )

    log_levels = np.zeros(num_months)
    direction = residual = net_inflow(log_changes)
    tolerance = 1e-26 * (log_changes @ log_changes)
    for _ in range(MAX_ITERATIONS_PER_MONTH * num_months):
        if (residual_norm_sq := residual @ residual) <= tolerance:
            return log_levels
        matvec = net_inflow(pair_counts * (direction[later] - direction[earlier]))
        step_size = residual_norm_sq / (direction @ matvec)
        log_levels = log_levels + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError("the price index did not converge")


def _find_months_connected_to_first(
    earlier: np.ndarray, later: np.ndarray
) -> np.ndarray:
    visited = np.arange(later.max() + 1) == 0
    while (frontier_edges := visited[earlier] != visited[later]).any():
        visited[earlier[frontier_edges]] = visited[later[frontier_edges]] = True
    return visited
