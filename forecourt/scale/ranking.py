"""Select the latest row, the top N rows or the mode of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.sql import with_sql_columns, aliased_columns, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    The result contains only the `keys` and `order_by` columns. Partial aggregation runs before the
    shuffle, so each task shuffles only one row for a hot key.
    """
    struct_df = df.selectExpr(*keys, f"{struct(order_by)} AS _row")
    latest_df = struct_df.groupBy(*keys).agg(*aliased_columns(_latest="max(_row)"))
    return latest_df.selectExpr(*keys, "_latest.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `limit` rows per key by the `order_by` expressions, numbered in `rank_col`.

    Spark applies the limit in each task before the shuffle, for limits up to
    spark.sql.optimizer.windowGroupLimitThreshold (1000 by default).
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return with_sql_columns(df, **{rank_col: f"row_number() OVER ({window})"}).filter(
        f"{rank_col} <= {limit}"
    )


def build_mode_expr(value_col: str, count_col: str) -> str:
    """Build an aggregate for the non-null mode of pre-counted rows. Ties go to the lowest value."""
    return f"min(if({value_col} IS NULL, NULL, struct(-{count_col}, {value_col} AS value))).value"
