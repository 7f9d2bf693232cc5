"""Base class for streaming jobs, handling table and checkpoint locations and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.stored import StoredTable
from forecourt.sources.tables import read_table, stream_table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in `folder` and resumes from them."""

    # Source tables passed to the constructor as static DataFrames, and those read as streams.
    STATIC_TABLES: tuple[str, ...] = ()
    STREAMED_TABLES: tuple[str, ...] = ("raw_listings",)

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        rules.require_off("latest_load_only", "null_dates_first")
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with the trigger interval `every`, or `availableNow` if it is unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in self.writers(*streams).items()
        ]

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, block until all queries terminate or one fails, and return the result."""
        queries = self.start(*streams, every=every)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    @classmethod
    def run_on(
        cls, spark: SparkSession, data_dir: str, folder: str, every: str | None = None
    ) -> DataFrame:
        """Create the job and run it on the source tables in `data_dir`."""
        job = cls(
            spark,
            folder,
            *(read_table(spark, data_dir, name) for name in cls.STATIC_TABLES),
        )
        streams = (stream_table(spark, data_dir, name) for name in cls.STREAMED_TABLES)
        return job.run(*streams, every=every)

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        index: Sequence[str] = (),
    ) -> StoredTable:
        """Return the stored table `name` in the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key, index)


def create_foreach_batch_writer(
    stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Create a writer that calls `write_batch` with each micro-batch and its label.

    The label is derived from the batch ID, so it stays the same when a batch is replayed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, f"batch-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)
