"""Tests that streaming matches batch results across micro-batch boundaries, restarts and replays."""

from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt import schemas
from forecourt.sources.tables import read_table, scan_stream
from forecourt.streaming import InventoryFromDecisions, RepostEpisodes
from tests.builders import (
    MAKES,
    ad,
    make_arrow_table,
    make_review,
    make_df,
    collect_sorted,
    stop_before_commit,
)

ADS, REVIEWS = "raw_listings", "listing_reviews"


class FileStreamSource:
    """A streaming input directory for one source table, read one file per micro-batch."""

    def __init__(self, spark, parent: Path, table_name: str):
        self.folder = parent / f"{table_name}_inbox"
        self.folder.mkdir()
        self.schema = schemas.SOURCE_TABLES[table_name]
        self.stream = scan_stream(
            spark, str(self.folder), self.schema, files_per_batch=1
        )

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(self.schema, rows)
        )
        pq.write_table(table, self.folder / f"{uuid4().hex}.parquet")


def delete_last_batch_commit(job_dir: Path) -> None:
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_newer_decisions_update_and_retract_releases_across_restarts(spark, tmp_path):
    listings = [ad(1, vin="a"), ad(2, vin="a", price=100), ad(3, vin="c", price=100)]
    static_dfs = make_df(spark, schemas.RAW_LISTINGS, listings), make_df(
        spark, schemas.MANUFACTURERS, MAKES
    )
    source = FileStreamSource(spark, tmp_path, REVIEWS)
    monday = datetime(2024, 9, 2)
    tuesday = datetime(2024, 9, 3)

    def run_inventory_job():
        job = InventoryFromDecisions(spark, str(tmp_path), *static_dfs)
        return collect_sorted(job.run(source.stream), "vin", "listing_id")

    assert run_inventory_job() == [("A", 1)]
    source.deliver(
        [make_review(2, "approved", monday), make_review(3, "approved", monday)]
    )
    assert run_inventory_job() == [("A", 2), ("C", 3)]

    vin_correction = make_review(2, "updated", tuesday, vin="B", listing_price=900)
    source.deliver(
        [
            vin_correction,
            make_review(3, "rejected", tuesday),
            make_review(1, "rejected", tuesday),
        ]
    )
    for table_name in ("decisions", "releases", "inventory"):
        with stop_before_commit(table_name):
            run_inventory_job()
    assert run_inventory_job() == [("A", 1), ("B", 2)]
    source.deliver([make_review(3, "approved", monday)])
    assert run_inventory_job() == [("A", 1), ("B", 2)]


def test_late_arriving_listing_merges_two_episodes_in_running_job(spark, tmp_path):
    first_ts, late_ts, last_ts = (
        datetime(2024, 1, 1) + timedelta(days=days) for days in (0, 14, 28)
    )
    source = FileStreamSource(spark, tmp_path, ADS)
    job = RepostEpisodes(spark, str(tmp_path))
    (query,) = job.start(source.stream, every="0 seconds")
    try:
        source.deliver(
            [
                ad(1, vin="a", posting_date=first_ts),
                ad(2, vin=" A", posting_date=last_ts),
            ]
        )
        query.processAllAvailable()
        assert job.result().count() == 2
        source.deliver([ad(3, vin="a", posting_date=late_ts, price=0)])
        query.processAllAvailable()
        assert collect_sorted(job.result()) == [
            ("A", first_ts, last_ts, 3, 10_000, 10_000)
        ]
    finally:
        query.stop()
