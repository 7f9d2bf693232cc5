"""Streaming jobs that consume only listings: routing, deduplication and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt import schemas
from forecourt.functions import quality
from forecourt.functions.digests import row_digest
from forecourt.functions.sql import with_sql_columns, literal, aliased_columns
from forecourt.functions.text import is_blank
from forecourt.functions.times import hours_interval
from forecourt.operators.cleaning import grade_listings
from forecourt.operators.inventory import filter_auto_accepted
from forecourt.operators.review import filter_flagged
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.scale.joins import union_all
from forecourt.sources.upserts import lookup_existing_rows
from forecourt.streaming.job import StreamJob, create_foreach_batch_writer


class ListingRouter(StreamJob):
    """Grades incoming listings and appends them to the `accepted` and `audit` tables.

    Grading is stateless, so each table uses a plain file sink with exactly-once semantics.
    """

    STATIC_TABLES = ("manufacturers",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        manufacturers: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        self._manufacturers = manufacturers

    def writers(self, listings: DataFrame) -> dict[str, DataStreamWriter]:
        graded_df = grade_listings(listings, self._manufacturers, self.rules)
        routes = {
            "accepted": filter_auto_accepted(graded_df).selectExpr(
                *schemas.LISTING.names
            ),
            "audit": filter_flagged(graded_df),
        }
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in routes.items()
        }

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.LISTING)
        return union_all(
            reader.parquet(f"{self.folder}/{name}").select(
                *aliased_columns(destination=literal(name)), "*"
            )
            for name in ("accepted", "audit")
        )


class ListingDeduplicator(StreamJob):
    """Appends the first occurrence of each listing. Edits and reposts are not duplicates.

    Rows are stored with a SHA-256 digest, so a batch is checked against that one narrow column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_schema = schemas.schema(schemas.ADVERTISEMENT, digest=schemas.BINARY)
        self._first_seen = self.table("first_seen", table_schema, ["digest"])

    def writers(self, listings: DataFrame) -> dict[str, DataStreamWriter]:
        ads_df = listings.selectExpr(*schemas.ADVERTISEMENT.names)
        return {"first_seen": create_foreach_batch_writer(ads_df, self._store)}

    def result(self) -> DataFrame:
        return self._first_seen.read().drop("digest")

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        hashed_df = with_sql_columns(
            batch_df.distinct(), digest=row_digest(batch_df.columns)
        )
        incoming_df, existing_df = lookup_existing_rows(self._first_seen, hashed_df)
        self._first_seen.append(
            incoming_df.join(existing_df, "digest", "left_anti"), batch_label
        )


class DailyQualityMonitor(StreamJob):
    """Counts data quality issues and late-arriving rows by posting day and state.

    The aggregation state is only a few counters per group, so it is never evicted and late rows
    are still counted.
    """

    LATE_AFTER_HOURS = 48
    STATE_PARTITIONS = 4
    COUNTS = schemas.schema(
        posting_day=schemas.DATE,
        state=schemas.TEXT,
        listings=schemas.LONG,
        missing_vin=schemas.LONG,
        bad_price=schemas.LONG,
        bad_mileage=schemas.LONG,
        late_rows=schemas.LONG,
    )

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self._counts = self.table("daily_counts", self.COUNTS, ["posting_day", "state"])

    def start(
        self, listings: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        # A query gets one state store per shuffle partition at startup and commits all of them in
        # every micro-batch. With a cluster's thousands of partitions, that overhead would far
        # exceed the cost of this small aggregation.
        conf = listings.sparkSession.conf
        original_partitions = conf.get("spark.sql.shuffle.partitions")
        conf.set("spark.sql.shuffle.partitions", self.STATE_PARTITIONS)
        try:
            return super().start(listings, every=every)
        finally:
            conf.set("spark.sql.shuffle.partitions", original_partitions)

    def writers(self, listings: DataFrame) -> dict[str, DataStreamWriter]:
        price_quality = quality.classify_price("price", self.rules)
        mileage_quality = quality.classify_mileage(
            "odometer", self.rules.suspicious_mileage
        )
        grouped = listings.groupBy(
            *aliased_columns(posting_day="date(posting_date)", state="upper(state)")
        )
        counts_df = grouped.agg(
            *aliased_columns(
                listings="count(*)",
                missing_vin=f"count_if({is_blank('vin')})",
                bad_price=f"count_if({quality.is_not_accepted(price_quality)})",
                bad_mileage=f"count_if({quality.is_not_accepted(mileage_quality)})",
                late_rows=f"count_if(loaded_at > posting_date + {hours_interval(self.LATE_AFTER_HOURS)})",
            )
        )
        return {
            "daily_counts": create_foreach_batch_writer(
                counts_df, self._store
            ).outputMode("update")
        }

    def result(self) -> DataFrame:
        return self._counts.read()

    def _store(self, totals_df: DataFrame, batch_label: str) -> None:
        # The batch label is omitted on purpose: a replayed batch must be fully consumed for Spark
        # to commit its state, and upserting the same totals is idempotent.
        self._counts.upsert(totals_df)
