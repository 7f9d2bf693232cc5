"""Skew-safe ordered window functions that spread large groups across tasks.

A standard window sends all rows of a key to one task. This module splits large groups into slices
of consecutive rows and adds the context each slice needs: overlapping boundary rows for lag and
lead, and a seed row with the aggregates carried over from other slices. A single window partitioned
by key and slice then gives exactly the same results. Small groups are not split.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forecourt.functions.sql import with_sql_columns, aliased_columns, struct
from forecourt.scale.hot_keys import (
    SAMPLES_PER_SLICE,
    find_hot_keys,
    sample_for_planning,
)
from forecourt.scale.joins import union_all, semi_join, anti_join
from forecourt.sources.scratch import is_file_backed, materialize


@dataclass(frozen=True)
class Shift:
    """A lead by `offset` rows, or a lag if negative. Null beyond the bounds of the group."""

    value: str
    offset: int


@dataclass(frozen=True)
class Running:
    """A cumulative 'sum', 'min', 'max' or 'first' of non-null values, including the current row."""

    function: str
    value: str


@dataclass(frozen=True)
class Total:
    """The sum over the whole group."""

    value: str


Measure = Shift | Running | Total
ROW_NUMBER = Running("sum", "1L")


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add `measures` to `df` over a window partitioned by `keys` and sorted by `order_by`.

    Nulls sort lowest and ties are ordered arbitrarily. With no keys, all rows form one group.
    `df` is eagerly materialized to a scratch table, so pass only the required columns.
    If `df` is already a table scan, only the rows of hot groups are materialized.
    """
    output_cols = [*df.columns, *measures]
    if not keys:
        df = with_sql_columns(df, _everything="true")
        keys = ["_everything"]
    if not is_file_backed(df):
        return _compute_sliced_measures(
            df, keys, order_by, descending, measures
        ).selectExpr(*output_cols)

    parts = []
    if (hot_keys := find_hot_keys(df, keys)) is not None:
        hot_df = semi_join(df, hot_keys, keys)
        df = anti_join(df, hot_keys, keys)
        parts.append(
            _compute_sliced_measures(hot_df, keys, order_by, descending, measures)
        )
    value_exprs = {name: measure.value for name, measure in measures.items()}
    regular_df = with_sql_columns(
        df, **value_exprs, _row="monotonically_increasing_id()"
    )
    window = _Ordering(tuple(keys), (*order_by, "_row"), descending).window()
    parts.append(_apply_measures(regular_df, window, measures))
    return union_all(part.selectExpr(*output_cols) for part in parts)


def _compute_sliced_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    measures: dict[str, Measure],
) -> DataFrame:
    output_cols = [*df.columns, *measures]
    # Materializing makes the row ID stable. It breaks ties, so a boundary can split duplicate rows.
    materialized_df = materialize(
        with_sql_columns(df, _row="monotonically_increasing_id()")
    )
    ordering = _Ordering(tuple(keys), (*order_by, "_row"), descending)
    reach = max(
        (abs(m.offset) for m in measures.values() if isinstance(m, Shift)), default=0
    )
    boundaries_df = _compute_slice_boundaries(materialized_df, ordering, max(reach, 1))

    df = with_sql_columns(
        materialized_df, **{name: measure.value for name, measure in measures.items()}
    )
    if boundaries_df is None:
        return _apply_measures(df, ordering.window(), measures).selectExpr(*output_cols)

    regular_df = with_sql_columns(
        anti_join(df, broadcast(boundaries_df), keys), _slice="0L", _role="'own'"
    )
    hot_df = _assign_slices(
        semi_join(df, broadcast(boundaries_df), keys), boundaries_df, ordering
    )
    aggregates = {name: m for name, m in measures.items() if not isinstance(m, Shift)}
    parts = [
        regular_df,
        (
            _with_overlap(hot_df, list(aggregates))
            if reach
            else with_sql_columns(hot_df, _role="'own'")
        ),
    ]
    if aggregates:
        parts.append(_build_slice_seed_rows(hot_df, ordering, aggregates))
    sliced_df = union_all(parts, fill_missing=True)
    window = ordering.window(within=["_slice"], leading=["_role != 'seed'"])
    return (
        _apply_measures(sliced_df, window, measures)
        .filter("_role = 'own'")
        .selectExpr(*output_cols)
    )


@dataclass(frozen=True)
class _Ordering:
    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool

    @property
    def place(self) -> str:
        """A composite sort key expression that orders rows across all groups."""
        return struct([*self.keys, *self.order])

    def window(self, within: Sequence[str] = (), leading: Sequence[str] = ()) -> str:
        direction = "DESC" if self.descending else "ASC"
        sort_exprs = [*leading, *(f"{column} {direction}" for column in self.order)]
        return f"PARTITION BY {', '.join([*self.keys, *within])} ORDER BY {', '.join(sort_exprs)}"


def _compute_slice_boundaries(
    materialized_df: DataFrame, ordering: _Ordering, reach: int
) -> DataFrame | None:
    """Return three rows per slice boundary: the overlap start, the split point and the overlap end.

    They are `reach` sampled rows apart, so each overlap contains at least `reach` rows.
    """
    if 2 * reach >= SAMPLES_PER_SLICE:
        raise ValueError(f"cannot shift by {SAMPLES_PER_SLICE // 2} rows or more")
    sample_df = sample_for_planning(materialized_df)
    if sample_df is None:
        return None
    sort_key = ordering.place
    window = ordering.window()
    boundaries_df = materialize(
        sample_df.selectExpr(
            f"row_number() OVER ({window}) AS number",
            f"lag({sort_key}, {reach}) OVER ({window}) AS before",
            f"{sort_key} AS cut",
            f"lead({sort_key}, {reach}) OVER ({window}) AS after",
        )
        .filter(f"number % {SAMPLES_PER_SLICE} = 0 AND after IS NOT NULL")
        .selectExpr("inline(array(before, cut, after))")
    )
    return None if boundaries_df.isEmpty() else boundaries_df


def _assign_slices(
    df: DataFrame, boundaries_df: DataFrame, ordering: _Ordering
) -> DataFrame:
    """Add `_passed`, the number of boundary points at or before each row, and derive `_slice`."""
    points_expr = (
        f"sort_array(collect_list({ordering.place}), {not ordering.descending})"
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(boundaries_df.count().bit_length()))
    )
    at_or_before_row = (
        f"get(_points, n + step - 1) {'>=' if ordering.descending else '<='} place"
    )
    binary_search = f"aggregate(array({steps}), 0, (n, step) -> if({at_or_before_row}, n + step, n))"
    # A scalar subquery sends the boundary points to each task once, without copying them into rows.
    indexed_df = with_sql_columns(
        df.withColumn("_points", boundaries_df.selectExpr(points_expr).scalar()),
        _passed=f"transform(array({ordering.place}), place -> {binary_search})[0]",
    )
    return with_sql_columns(indexed_df.drop("_points"), _slice="(_passed + 1) DIV 3")


def _with_overlap(sliced_df: DataFrame, aggregate_cols: list[str]) -> DataFrame:
    """Copy rows near a boundary into the adjacent slice, excluding the copies from aggregates."""
    target_slices = """CASE _passed % 3 WHEN 1 THEN array(_slice, _slice + 1)
                                 WHEN 2 THEN array(_slice, _slice - 1) ELSE array(_slice) END"""
    return with_sql_columns(
        with_sql_columns(sliced_df, _sent_to=f"explode({target_slices})"),
        _role="if(_sent_to = _slice, 'own', 'lent')",
        **{name: f"if(_sent_to = _slice, {name}, NULL)" for name in aggregate_cols},
        _slice="_sent_to",
    )


def _build_slice_seed_rows(
    hot_df: DataFrame, ordering: _Ordering, aggregates: dict[str, Running | Total]
) -> DataFrame:
    """Build one seed row per slice with the partial aggregates from other slices of its group."""
    slice_window = f"PARTITION BY {', '.join(ordering.keys)} ORDER BY _slice"
    partial_exprs, seed_exprs = {}, {}
    for name, measure in aggregates.items():
        if isinstance(measure, Total):
            partial_exprs[name] = f"sum({name})"
            seed_exprs[name] = (
                f"{_build_window_expr(name, measure, slice_window)} - coalesce({name}, 0)"
            )
            continue
        if measure.function == "first":
            agg_func = "max_by" if ordering.descending else "min_by"
            partial_exprs[name] = (
                f"{agg_func}({name}, {ordering.place}) FILTER (WHERE {name} IS NOT NULL)"
            )
        else:
            partial_exprs[name] = f"{measure.function}({name})"
        seed_exprs[name] = _build_window_expr(
            name, measure, slice_window, up_to="1 PRECEDING"
        )
    partials_df = hot_df.groupBy(*ordering.keys, "_slice").agg(
        *aliased_columns(**partial_exprs)
    )
    return with_sql_columns(partials_df, **seed_exprs, _role="'seed'")


def _build_window_expr(
    column: str, measure: Measure, window: str, up_to: str = "CURRENT ROW"
) -> str:
    frame_prefix = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    match measure:
        case Shift(offset=offset):
            return f"lead({column}, {offset}) OVER ({window})"
        case Total():
            return f"sum({column}) OVER ({frame_prefix} UNBOUNDED FOLLOWING)"
        case Running(function="first"):
            return f"first({column}) IGNORE NULLS OVER ({frame_prefix} {up_to})"
        case Running(function="sum" | "min" | "max" as function):
            return f"{function}({column}) OVER ({frame_prefix} {up_to})"
    raise ValueError(f"unknown measure {measure}")


def _apply_measures(
    df: DataFrame, window: str, measures: dict[str, Measure]
) -> DataFrame:
    return with_sql_columns(
        df,
        **{name: _build_window_expr(name, m, window) for name, m in measures.items()},
    )
