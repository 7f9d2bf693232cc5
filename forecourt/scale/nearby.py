"""Counting the rows that lie close in time to each row, without forming pairs of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.sql import with_sql_columns, inline_rows
from forecourt.functions.times import hours_interval
from forecourt.scale.hot_keys import split_hot_groups
from forecourt.scale.ordered import Running, with_window_measures


def count_within_time_window(
    rows: DataFrame, time: str, span_hours: int, **scopes: Sequence[str]
) -> DataFrame:
    """Add how many rows, itself included, lie within `span_hours` of each row's non-null `time`.

    Each of `scopes` names a count and the keys within which it is taken. They go from coarse to
    fine, each with the keys of the one before, so that ordinary groups need just one shuffle.
    """
    (name, keys), *finer = scopes.items()
    ordinary, hot = split_hot_groups(rows, keys)
    frames = {
        count: _build_window_count_expr(within, time, span_hours)
        for count, within in scopes.items()
    }
    counted = with_sql_columns(ordinary, **frames)
    if hot is None:
        return counted
    swept = _count_by_sweep_line(hot, keys, time, span_hours, name)
    if finer:
        swept = count_within_time_window(swept, time, span_hours, **dict(finer))
    return counted.unionByName(swept)


def _build_window_count_expr(keys: Sequence[str], time: str, span_hours: int) -> str:
    """Two growing window frames cost one step per row; a sliding one is recounted for every row."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {time} RANGE BETWEEN UNBOUNDED PRECEDING AND"
    not_too_late = f"{hours_interval(span_hours)} FOLLOWING"
    too_early = f"INTERVAL '{span_hours}:00:00.000001' HOUR TO SECOND PRECEDING"
    return f"count(*) OVER ({window} {not_too_late}) - count(*) OVER ({window} {too_early})"


def _count_by_sweep_line(
    rows: DataFrame, keys: Sequence[str], time: str, span_hours: int, name: str
) -> DataFrame:
    """Each row opens a period one span before its time and closes it one span after.

    The number of periods open at a row's own time is a running sum, which can be cut into slices.
    """
    span = hours_interval(span_hours)
    events = [(f"{time} - {span}", "1L"), (time, "0L"), (f"{time} + {span}", "-1L")]
    in_turn = with_sql_columns(
        rows.selectExpr("*", inline_rows(["_at", "_opens"], events)), _turn="-_opens"
    )
    swept = with_window_measures(
        in_turn, keys, ["_at", "_turn"], **{name: Running("sum", "_opens")}
    )
    return swept.filter("_opens = 0").selectExpr(*rows.columns, name)
