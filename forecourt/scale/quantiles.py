"""Exact quantiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module counts
each value's occurrences first, then looks up the quantile positions in the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.scale.ordered import Running, Total, with_window_measures


def describe_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **extra_aggs: tuple[str, str],
) -> DataFrame:
    """Return summary statistics for the numeric column `value_col`, one row per group of `keys`.

    The result has `row_count`, `value_count` (non-null values), `min_value`, `max_value` and a
    column per entry of `quantiles`, interpolated linearly at position p * (n - 1). Each entry of
    `extra_aggs` adds an aggregate in the same pass, given as ('sum', 'min' or 'max', expression).
    """
    value_counts_df = df.groupBy(*keys, *aliased_columns(_value=value_col)).agg(
        *aliased_columns(
            _rows="count(*)",
            **{name: f"{func}({expr})" for name, (func, expr) in extra_aggs.items()},
        )
    )
    frequency = "if(_value IS NULL, 0L, _rows)"
    ranked_df = with_window_measures(
        value_counts_df,
        keys,
        ["_value"],
        _upto=Running("sum", frequency),
        _n=Total(frequency),
    )

    bound_exprs, quantile_exprs = {}, {}
    for name, probability in quantiles.items():
        for rounding in ("floor", "ceil"):
            position = f"{rounding}({probability} * (_n - 1))"
            bound_exprs[f"_{rounding}_{name}"] = (
                f"double(min(_value) FILTER (WHERE _upto > {position}))"
            )
        fraction = f"double({probability} * (value_count - 1) % 1)"
        quantile_exprs[name] = (
            f"_floor_{name} + {fraction} * (_ceil_{name} - _floor_{name})"
        )
    summary_df = ranked_df.groupBy(*keys).agg(
        *aliased_columns(
            row_count="sum(_rows)",
            value_count="max(_n)",
            min_value="min(_value)",
            max_value="max(_value)",
            **{name: f"{func}({name})" for name, (func, _) in extra_aggs.items()},
            **bound_exprs,
        )
    )
    return with_sql_columns(summary_df, **quantile_exprs).drop(*bound_exprs)
