"""DataFrame helpers shared by the operators: row keys, filtering by key and cumulative offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    shiftright,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

DIGEST_BYTES = 16
SLICES_PER_PARTITION = 4
# By default, `to_json` omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of `value`."""
    return substring(unhex(sha2(value, 256)), 1, DIGEST_BYTES)


def row_key() -> Column:
    """Hash a document's id and text into a key, since ids may be null or duplicated."""
    return digest(concat_ws(":", col("doc_id"), xxhash64(text_or_empty())))


def full_row_key() -> Column:
    """Hash all columns into a key, so that rows with the same key are interchangeable."""
    return digest(
        to_json(struct("*").withField("text", xxhash64("text")), LOSSLESS_JSON_OPTIONS)
    )


def temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of `df`."""
    existing_names, prefix = {column.lower() for column in df.columns}, "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def select_rows_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `documents` for each `row_key` in the single-column DataFrame `keys`."""
    (key_col,) = temp_column_names(documents, "key")
    deduplicated = documents.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated.join(keys.toDF(key_col), key_col, "left_semi").drop(key_col)


def with_cumulative_offset(
    df: DataFrame, output_col: str, group_key: Column, sort_hash: Column, size: Column
) -> DataFrame:
    """Add `output_col`, the total `size` of the preceding rows in the group, by `sort_hash` order.

    Each group is split into slices by the hash's leading bits. Each slice computes a running sum
    and adds the totals of the preceding slices, so even the largest group is spread over all tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (SLICES_PER_PARTITION * num_partitions).bit_length()
    slice_col, hash_col, size_col, offset_col = temp_column_names(
        df, "place", "drawn", "amount", "before"
    )
    sliced = df.withColumns(
        {hash_col: sort_hash, size_col: size.cast("long")}
    ).withColumn(
        slice_col,
        struct(
            group_key.alias("group"),
            shiftright(hash_col, 64 - slice_bits).alias("slice"),
        ),
    )

    def sum_preceding(partition_col: str, order_col: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size_col).over(window) - col(size_col)

    slice_totals = sliced.groupBy(slice_col).agg(F.sum(size_col).alias(size_col))
    slice_offsets = slice_totals.select(
        slice_col,
        sum_preceding(f"{slice_col}.group", f"{slice_col}.slice").alias(offset_col),
    )
    return (
        sliced.join(slice_offsets.hint("shuffle_hash"), slice_col)
        .withColumn(output_col, col(offset_col) + sum_preceding(slice_col, hash_col))
        .drop(slice_col, hash_col, size_col, offset_col)
    )
