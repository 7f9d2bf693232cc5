"""Helpers for upserting an incoming batch into a keyed `StoredTable`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.sql import struct
from forecourt.scale.joins import skew_safe_join
from forecourt.scale.ranking import latest_per_key
from forecourt.sources.scratch import materialize
from forecourt.sources.stored import StoredTable


def lookup_existing_rows(
    table: StoredTable, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `incoming_df` and the existing rows of `table` with matching keys.

    `incoming_df` is computed only once. For a small batch, only its keys' buckets are read, and
    Spark broadcasts the keys instead of shuffling the table.
    """
    if not table.writes():
        return incoming_df, table.read()
    incoming_df = materialize(incoming_df)
    return incoming_df, table.lookup(incoming_df)


def upsert_latest(
    table: StoredTable, incoming_df: DataFrame, order_by: Sequence[str], label: str
) -> None:
    """Upsert the latest row per key by `order_by`, unless the existing row is at least as recent.

    The result is unaffected by out-of-order or duplicate rows.
    """
    latest_df, existing_df = lookup_existing_rows(
        table, latest_per_key(incoming_df, table.key, order_by)
    )
    existing_versions = existing_df.selectExpr(
        *table.key, f"{struct(order_by)} AS standing"
    )
    joined_df = skew_safe_join(latest_df, existing_versions, table.key, "left")
    table.upsert(joined_df.filter(f"{struct(order_by)} > standing IS NOT FALSE"), label)
