"""Sessionize each vehicle's listings into episodes of time on the market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt import schemas
from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.functions.text import normalize_key_or_null
from forecourt.functions.times import hours_interval, time_bucket
from forecourt.sources.upserts import lookup_existing_rows
from forecourt.streaming.job import StreamJob, create_foreach_batch_writer

EPISODES = schemas.schema(
    vin=schemas.TEXT,
    first_posted=schemas.TIMESTAMP,
    last_posted=schemas.TIMESTAMP,
    postings=schemas.LONG,
    min_price=schemas.LONG,
    max_price=schemas.LONG,
)
_EPISODE_AGGREGATIONS = {
    "first_posted": "min(first_posted)",
    "last_posted": "max(last_posted)",
    "postings": "sum(postings)",
    "min_price": "min(min_price)",
    "max_price": "max(max_price)",
}


class RepostEpisodes(StreamJob):
    """Groups a vehicle's listings into episodes that end after `gap_hours` of inactivity.

    Episodes are never final, since a late-arriving listing can extend one or merge two.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 336):
        super().__init__(spark, folder)
        self._gap_hours = gap_hours
        self._episodes = self.table("episodes", EPISODES, ["vin"])

    def writers(self, listings: DataFrame) -> dict[str, DataStreamWriter]:
        postings = listings.selectExpr(
            f"{normalize_key_or_null('vin')} AS vin",
            "posting_date AS first_posted",
            "posting_date AS last_posted",
            "1L AS postings",
            "if(price > 0, price, NULL) AS min_price",
            "if(price > 0, price, NULL) AS max_price",
        ).dropna(subset=["vin", "first_posted"])
        return {"episodes": create_foreach_batch_writer(postings, self._store)}

    def result(self) -> DataFrame:
        return self._episodes.read()

    def _store(self, postings: DataFrame, label: str) -> None:
        # Postings in the same gap-sized time bucket always share an episode. Pre-aggregating them
        # limits even a heavily skewed VIN to one row per bucket.
        period = aliased_columns(period=time_bucket("first_posted", self._gap_hours))
        intervals = (
            postings.groupBy("vin", *period)
            .agg(*aliased_columns(**_EPISODE_AGGREGATIONS))
            .drop("period")
        )
        intervals, existing_episodes = lookup_existing_rows(self._episodes, intervals)
        self._episodes.upsert(
            merge_intervals(intervals.unionByName(existing_episodes), self._gap_hours),
            label,
        )


def merge_intervals(intervals: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each vehicle's posting intervals that overlap or are at most `gap_hours` apart."""
    running_window = "PARTITION BY vin ORDER BY first_posted, last_posted"
    preceding_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    previous_end = f"max(last_posted) OVER ({preceding_window})"
    with_gap_flag = with_sql_columns(
        intervals,
        after_silence=f"first_posted > {previous_end} + {hours_interval(gap_hours)}",
    )
    with_episode_id = with_sql_columns(
        with_gap_flag, episode=f"count_if(after_silence) OVER ({running_window})"
    )
    return (
        with_episode_id.groupBy("vin", "episode")
        .agg(*aliased_columns(**_EPISODE_AGGREGATIONS))
        .drop("episode")
    )
