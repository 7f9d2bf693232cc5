"""Detect hot keys, which have too many rows for one task, so they can be processed separately.

Detection uses a sample, which only affects how the work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forecourt.scale.joins import skew_safe_join, semi_join, anti_join
from forecourt.sources.scratch import materialize

# The slice size is the approximate maximum number of rows per key that one task should process.
ROWS_PER_SLICE_SETTING = "spark.forecourt.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 250_000
# The slice size grows to keep the slice count within this limit. That bounds the sample, split
# points and hot keys regardless of data volume, so they can be broadcast.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 64


def sample_for_planning(df: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice, or return None if `df` fits in one slice."""
    target_size = int(
        df.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    row_count = df.count()
    slice_size = max(target_size, row_count // MAX_SLICES, SAMPLES_PER_SLICE)
    return (
        df.sample(SAMPLES_PER_SLICE / slice_size, seed=0)
        if row_count > slice_size
        else None
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys estimated to exceed one slice, with a broadcast hint, or None if none do."""
    sample = sample_for_planning(df)
    if sample is None:
        return None
    key_counts = sample.groupBy(*keys).count()
    hot_keys = materialize(
        key_counts.filter(f"count > {SAMPLES_PER_SLICE}").select(*keys)
    )
    return None if hot_keys.isEmpty() else broadcast(hot_keys)


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed rows and hot-key rows (None if there are no hot keys)."""
    materialized = materialize(df)
    hot_keys = find_hot_keys(materialized, keys)
    if hot_keys is None:
        return materialized, None
    return anti_join(materialized, hot_keys, keys), semi_join(
        materialized, hot_keys, keys
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left outer join that handles skew on either side. Null keys never match.

    Spark can split only the left side of a left outer join. A hot key in `right` is guaranteed to
    match, so its rows use an inner join, where Spark can split both sides.
    """
    hot_keys = find_hot_keys(right, keys)
    right = right.dropna(subset=list(keys))
    if hot_keys is None:
        return skew_safe_join(left, right, keys, "left")
    non_skewed = (anti_join(side, hot_keys.dropna(), keys) for side in (left, right))
    skewed = (semi_join(side, hot_keys.dropna(), keys) for side in (left, right))
    return skew_safe_join(*non_skewed, keys, "left").unionByName(
        skew_safe_join(*skewed, keys)
    )
