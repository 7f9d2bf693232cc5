"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import TempFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the application or enclosing `scratch_scope` exits."""
    folder = TempFolder(spark, get_checkpoint_dir(spark), "forecourt")
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so long-running jobs don't accumulate them."""
    tracked_folders: list[TempFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result to a scratch table and return a scan of it.

    This truncates the lineage and gives Spark accurate size statistics to choose a join strategy.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession))


def is_file_backed(rows: DataFrame) -> bool:
    """Return whether `rows` only scans, projects and filters files, and so is cheap to re-read."""
    plan = rows._jdf.queryExecution().analyzed().treeString()
    plan_nodes = re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE)
    return set(plan_nodes) <= {"Project", "Filter", "Relation"}


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and free the disk space used by its intermediate data.

    Scratch tables are deleted at the end, and shuffle files as soon as their step is written.
    """
    folder = create_scratch_folder(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            return _store(build(), folder)
    finally:
        if previous_setting != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
