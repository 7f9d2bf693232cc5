"""Streaming jobs, each run over the files currently available in a source table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.scratch import create_scratch_folder
from forecourt.streaming.deadlines import ReviewDeadlines
from forecourt.streaming.episodes import RepostEpisodes
from forecourt.streaming.inventory import InventoryFromDecisions, InventoryFromListings
from forecourt.streaming.listings import (
    DailyQualityMonitor,
    ListingDeduplicator,
    ListingRouter,
)


def stream_route_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade incoming listings and route them to the accepted table or the audit table."""
    return ListingRouter.run_on(spark, data_dir, create_scratch_folder(spark))


def stream_dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings that were redelivered unchanged."""
    return ListingDeduplicator.run_on(spark, data_dir, create_scratch_folder(spark))


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues and late arrivals by posting day and state."""
    return DailyQualityMonitor.run_on(spark, data_dir, create_scratch_folder(spark))


def stream_repost_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's listings using a two-week inactivity gap."""
    return RepostEpisodes.run_on(spark, data_dir, create_scratch_folder(spark))


def stream_consumer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the inventory incrementally as listings arrive."""
    return InventoryFromListings.run_on(spark, data_dir, create_scratch_folder(spark))


def stream_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the inventory incrementally as review decisions are added and revised."""
    return InventoryFromDecisions.run_on(spark, data_dir, create_scratch_folder(spark))


def stream_review_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match suspicious listings to decisions, marking them overdue after a week without one."""
    return ReviewDeadlines.run_on(spark, data_dir, create_scratch_folder(spark))
