"""Batch and streaming readers for the source tables, with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.functions.times import is_before
from forecourt.schemas import SOURCE_TABLES
from forecourt.sources import files
from forecourt.sources.stored import StoredTable

CATALOG_PREFIX = "table:"
STORED_PREFIX = "stored:"


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


def require_columns(columns: Sequence[str], schema: StructType, source: str) -> None:
    """Raise `MissingColumnsError` if any column in `schema` is missing from `columns`."""
    actual_columns = {name.lower() for name in columns}
    if missing_columns := [name for name in schema.names if name not in actual_columns]:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_columns)}"
        )


def scan(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a Parquet path, a catalog "table:NAME" or a "stored:PATH".

    Spark reads missing Parquet columns as nulls, so a job could silently publish incorrect results.
    To prevent this, one file is checked first and a missing column raises `MissingColumnsError`.
    """
    if location.startswith(STORED_PREFIX):
        stored_table = StoredTable(spark, location.removeprefix(STORED_PREFIX), schema)
        if not (folders := stored_table.current_folders()):
            raise FileNotFoundError(f"there is no stored table at {stored_table.path}")
        require_columns(spark.read.parquet(folders[-1]).columns, schema, location)
        return stored_table.read()
    if location.startswith(CATALOG_PREFIX):
        table = spark.table(location.removeprefix(CATALOG_PREFIX))
        require_columns(table.columns, schema, location)
        return table.to(schema)
    df = spark.read.schema(schema).parquet(location)
    if (columns := files.read_parquet_column_names(df)) is not None:
        require_columns(columns, schema, location)
    return df


def to_sql_identifier(spark: SparkSession, location: str) -> str:
    """Return a session-independent SQL identifier for a Parquet path or a catalog "table:NAME"."""
    if location.startswith(CATALOG_PREFIX):
        return location.removeprefix(CATALOG_PREFIX)
    return f"parquet.`{files.qualify_path(spark, location).replace('`', '``')}`"


def scan_stream(
    spark: SparkSession, location: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream.

    The schema of any existing data is validated as in `scan`.
    """
    scan(spark, location, schema)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if files.is_file(spark, location):
        # The file stream source only accepts folders and globs, so match the file with a glob.
        folder, _, name = location.rpartition("/")
        location = f"{folder or '.'}/{{{name}}}"
    return reader.parquet(location)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the source table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table `name` from `data_dir`."""
    return scan(spark, table_path(data_dir, name), SOURCE_TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table `name` from `data_dir` as a file stream."""
    return scan_stream(spark, table_path(data_dir, name), SOURCE_TABLES[name])


def split_by_time(
    df: DataFrame, column: str, cutoffs: Sequence[str]
) -> dict[str, DataFrame]:
    """Split `df` into named batches at ascending `cutoffs`. Null timestamps go in the last one."""
    batches = {}
    for cutoff in cutoffs:
        batches[f"before-{cutoff}"] = df.filter(is_before(column, cutoff))
        df = df.filter(f"NOT {is_before(column, cutoff)}")
    return batches | {"latest": df}
