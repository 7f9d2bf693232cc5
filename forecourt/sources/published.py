"""Publish results under stable paths and names for consumers that don't use this library."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.sql import literal
from forecourt.sources import files

# Manifest of the published files. Parquet and CSV readers ignore underscore-prefixed names.
PUBLISHED_MARKER = "_PUBLISHED"


class PublishedFolder:
    """An output folder at `path` that exposes only the latest committed version.

    Each version is staged in `path`.versions and committed by renaming. The previous version is
    archived there so it can be restored; cleaning up old versions is left to the owner. Files added
    to the folder by other processes are preserved. Concurrent publishers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    def new_draft(self) -> str:
        """Return a staging path for a new version, invisible to readers until committed."""
        existing_names = files.list_names(self._spark, self.path)
        if existing_names and PUBLISHED_MARKER not in existing_names:
            raise FileExistsError(
                f"{self.path} holds files that were not published there"
            )
        return self._version("draft")

    def complete(self, staging_path: str) -> None:
        """Commit `staging_path`, replacing the currently published version."""
        spark = self._spark
        archive_path = self._version("retired")
        files.create_marker(
            spark,
            f"{staging_path}/{PUBLISHED_MARKER}",
            files.list_names(spark, staging_path),
        )
        if not files.exists(spark, self.path):
            files.rename(spark, staging_path, self.path)
            return
        if unmanaged_names := set(files.list_names(spark, self.path)):
            unmanaged_names -= {
                PUBLISHED_MARKER,
                *files.read_marker(spark, f"{self.path}/{PUBLISHED_MARKER}"),
            }
        files.rename(spark, self.path, archive_path)
        try:
            files.rename(spark, staging_path, self.path)
        except BaseException:
            files.rename(spark, archive_path, self.path)
            raise
        for name in unmanaged_names:
            files.rename(spark, f"{archive_path}/{name}", f"{self.path}/{name}")

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new staging path and commit it on exit, unless the block raises."""
        staging_path = self.new_draft()
        yield staging_path
        self.complete(staging_path)

    def _version(self, state: str) -> str:
        now = datetime.now(timezone.utc)
        return f"{self.path}.versions/{state}-{now:%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def publish_table(df: DataFrame, path: str, table_name: str | None = None) -> DataFrame:
    """Overwrite the plain Parquet table at `path` with `df` and return a scan of it.

    If `table_name` is given, also register the folder as an external catalog table for BI tools.
    """
    spark = df.sparkSession
    with PublishedFolder(spark, path).publishing() as staging_path:
        df.write.parquet(staging_path)
    if table_name:
        location_clause = f"LOCATION {literal(files.qualify_path(spark, path))}"
        columns_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet {location_clause}"
        )
        spark.sql(f"ALTER TABLE {table_name} SET {location_clause}")
    return spark.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the session-scoped temporary view `name` and return it."""
    df.createOrReplaceTempView(name)
    return df
