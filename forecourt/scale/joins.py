"""Join utilities for skewed keys and inputs of unknown size."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from forecourt.functions.sql import all_of, with_sql_columns, aliased_columns, struct

MAX_BROADCAST_ROWS = 20_000
MAX_INLINE_OPTIONS = 1000


def has_at_most_rows(df: DataFrame, count: int) -> bool:
    """Return whether `df` has at most `count` rows, fetching no more than `count + 1`."""
    return len(df.select().take(count + 1)) <= count


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to `lookup` if it has at most `MAX_BROADCAST_ROWS` rows.

    Spark can't estimate the size of a database or in-memory lookup, and would shuffle all
    listings before discovering that it has only 40 rows.
    """
    return broadcast(lookup) if has_at_most_rows(lookup, MAX_BROADCAST_ROWS) else lookup


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null if `fill_missing` is set."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how="inner"
) -> DataFrame:
    """Join `left` to `right`, usually a per-key aggregate, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. An aggregate on the same key before
    or after a plain join prevents this. A null-safe join partitions differently, so it qualifies.
    """
    renamed = right.withColumnsRenamed({key: f"_their_{key}" for key in keys})
    join_condition = expr(all_of(f"{key} <=> _their_{key}" for key in keys))
    return left.join(renamed, join_condition, how).drop(
        *(f"_their_{key}" for key in keys)
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` with a matching key in `right`. Either side may be skewed."""
    return skew_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` with no matching key in `right`. Either side may be skewed."""
    return skew_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def cross_join_options(
    df: DataFrame,
    options: DataFrame,
    spread_by: str,
    max_inline: int = MAX_INLINE_OPTIONS,
) -> DataFrame:
    """Cross join `df` with `options`, for example each vehicle with each set of loan terms.

    Up to `max_inline` options are sent to the tasks as a single array, which avoids shuffling `df`.
    Above that, `df` is sharded on the `spread_by` column and options are replicated to each shard.
    """
    if has_at_most_rows(options, max_inline):
        options_array = options.agg(
            *aliased_columns(options=f"collect_list({struct(options.columns)})")
        ).scalar()
        return df.withColumn("_options", options_array).selectExpr(
            *df.columns, "inline(_options)"
        )
    num_shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = with_sql_columns(df, _shard=f"pmod(hash({spread_by}), {num_shards})")
    replicated_options = with_sql_columns(
        options, _shard=f"explode(sequence(0, {num_shards - 1}))"
    )
    return sharded.join(replicated_options.hint("merge"), "_shard").drop("_shard")
