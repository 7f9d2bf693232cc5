"""Limit the input split size so that scan tasks can sort their rows in memory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
# Listings are about ten times larger in memory than in Parquet.
MAX_SPLIT_BYTES = 32 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap each task's input at `MAX_SPLIT_BYTES`, as far as row group sizes allow."""
    original_setting = spark.conf.get(SPLIT_SIZE_SETTING)
    current_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set(SPLIT_SIZE_SETTING, str(min(current_bytes, MAX_SPLIT_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SIZE_SETTING, original_setting)
