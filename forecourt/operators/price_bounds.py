"""Estimate each make's price range by sigma clipping, for comparison with the fixed price rules."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from forecourt import schemas
from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.functions.text import normalize_key_or_null
from forecourt.scale.hot_keys import split_hot_groups
from forecourt.scale.joins import skew_safe_join, union_all
from forecourt.sources.scratch import materialize

PRICE_BOUNDS_SCHEMA = schemas.schema(
    make=schemas.TEXT,
    listings=schemas.LONG,
    kept=schemas.LONG,
    low_price=schemas.LONG,
    high_price=schemas.LONG,
    accepted_but_clipped=schemas.LONG,
)

# Prevents floating-point error from clipping a price that is exactly at the threshold.
_TOLERANCE_FACTOR = 1 + 1e-9


def clipped_price_bounds(listings: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute price bounds per make, clipping log prices over `deviations` sigmas from the mean.

    Clipping runs on counts per distinct price and repeats until convergence. Makes with few enough
    distinct prices are processed in a single task; the rest need one aggregation per iteration.
    """
    price_counts = (
        listings.where("listing_price > 0")
        .groupBy(
            *aliased_columns(make=normalize_key_or_null("make"), price="listing_price")
        )
        .agg(
            *aliased_columns(
                count="count(*)", accepted="count_if(price_quality_status = 'accepted')"
            )
        )
        .where("make IS NOT NULL")
    )
    small_groups, hot_groups = split_hot_groups(price_counts, ["make"])
    report = _clip_with_pandas(small_groups, deviations * _TOLERANCE_FACTOR)
    if hot_groups is None:
        return report
    return report.unionByName(
        _summarize_clipping(
            hot_groups, _clip_iteratively(hot_groups, deviations * _TOLERANCE_FACTOR)
        )
    )


def _clip_with_pandas(price_counts: DataFrame, deviations: float) -> DataFrame:
    def clip_group(key: tuple, prices: pd.DataFrame) -> pd.DataFrame:
        inliers = prices
        while len(inliers) > 1:
            offsets = np.log(inliers["price"].to_numpy())
            offsets -= np.average(offsets, weights=inliers["count"])
            threshold = deviations * np.sqrt(
                np.average(offsets**2, weights=inliers["count"])
            )
            if (is_inlier := np.abs(offsets) <= threshold).all():
                break
            inliers = inliers[is_inlier]
        accepted_but_clipped = prices["accepted"].sum() - inliers["accepted"].sum()
        bounds = inliers["price"].min(), inliers["price"].max()
        return pd.DataFrame(
            [
                (
                    *key,
                    prices["count"].sum(),
                    inliers["count"].sum(),
                    *bounds,
                    accepted_but_clipped,
                )
            ]
        )

    return price_counts.groupBy("make").applyInPandas(clip_group, PRICE_BOUNDS_SCHEMA)


def _summarize_clipping(price_counts: DataFrame, bounds: DataFrame) -> DataFrame:
    flagged = with_sql_columns(
        skew_safe_join(price_counts, bounds, ["make"]),
        stays="price BETWEEN low AND high",
    )
    return flagged.groupBy("make").agg(
        *aliased_columns(
            listings="sum(count)",
            kept="sum(if(stays, count, 0))",
            low_price="min(low)",
            high_price="max(high)",
            accepted_but_clipped="sum(if(stays, 0, accepted))",
        )
    )


def _clip_iteratively(price_counts: DataFrame, deviations: float) -> DataFrame:
    """Run distributed sigma clipping to convergence and return `low` and `high` prices per make."""
    # Centre log prices on the previous mean to keep the variance numerically stable.
    inliers = with_sql_columns(price_counts, mean="0D", kept="0L")
    converged_bounds = []
    while True:
        moments = (
            with_sql_columns(inliers, offset="ln(price) - mean")
            .groupBy("make")
            .agg(
                *aliased_columns(
                    low="min(price)",
                    high="max(price)",
                    settled="sum(count) = max(kept) OR min(price) = max(price)",
                    kept="sum(count)",
                    centre="max(mean)",
                    shift="sum(count * offset) / sum(count)",
                    square="sum(count * offset * offset) / sum(count)",
                )
            )
        )
        stddev = "sqrt(greatest(square - shift * shift, 0))"
        threshold = f"{deviations} * {stddev}"
        state = materialize(
            with_sql_columns(moments, mean="centre + shift", reach=threshold)
        )
        converged_bounds.append(state.where("settled").select("make", "low", "high"))
        unconverged = state.where("NOT settled").select(
            "make", "mean", "reach", "kept", "low", "high"
        )
        if unconverged.isEmpty():
            return union_all(converged_bounds)
        # Filter on the current bounds so that previously clipped prices stay excluded.
        inliers = skew_safe_join(price_counts, unconverged, ["make"]).where(
            "price BETWEEN low AND high AND abs(ln(price) - mean) <= reach"
        )
