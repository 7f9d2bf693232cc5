"""Test data builders and helpers. All listings, VINs and reviews are synthetic."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import DEFAULT_RULES, Datasets, schemas
from forecourt.sources import files
from forecourt.sources.tables import table_path

# Covers an acronym, a two-word name, a hyphen, a duplicate and a trailing space.
MAKES = [
    {"manufacturer": name}
    for name in (
        "BMW",
        "Ford",
        "Freightliner ",
        "Land Rover",
        "Mazda",
        "Mazda",
        "Mercedes-Benz",
    )
]


def ad(id: int | None, **changes) -> dict:
    """Build a raw listing that passes every rule, then apply the overrides in `changes`."""
    return {
        "id": id,
        "price": 10_000,
        "vin": f"v{id}",
        "manufacturer": "ford",
        "model": "focus",
        "year": 2015,
        "odometer": 50_000,
        "fuel": "gas",
        "title_status": "clean",
        "posting_date": datetime(2024, 9, 1),
        "region": "denver",
        "state": "co",
        "lat": 39.75,
        "long": -105.0,
        "loaded_at": datetime(2024, 9, 2),
    } | changes


def make_review(
    listing_id: int | None,
    status: str | None,
    at: datetime | None = None,
    **corrections,
) -> dict:
    """Build a review row. Keys in `corrections` omit the `corrected_` prefix."""
    corrected_fields = {
        f"corrected_{name}": value for name, value in corrections.items()
    }
    return {
        "listing_id": listing_id,
        "approval_status": status,
        "reviewed_at": at,
        **corrected_fields,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def columns(spark: SparkSession, **values: list) -> DataFrame:
    """Create a DataFrame from one list of values per column."""
    table = pa.table(values)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_datasets(spark, ads, reviews=(), makes=MAKES, rules=DEFAULT_RULES) -> Datasets:
    return Datasets(
        make_df(spark, schemas.RAW_LISTINGS, ads),
        make_df(spark, schemas.MANUFACTURERS, makes),
        make_df(spark, schemas.REVIEWS, reviews),
        rules,
    )


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every source table to `folder` as Parquet. Tables not provided are written empty."""
    for name, schema in schemas.SOURCE_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            table_path(str(folder), name),
        )
    return str(folder)


def bag(rows: DataFrame, *names: str) -> Counter:
    """Collect rows as a multiset of tuples, replacing NaN with a string so it compares equal."""
    table = (rows.select(*names) if names else rows).toArrow()
    values = (
        [v if v == v else "NaN" for v in column.to_pylist()] for column in table.columns
    )
    return Counter(zip(*values))


def collect_sorted(rows: DataFrame, *names: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        bag(rows, *names).elements(), key=lambda row: [(v is not None, v) for v in row]
    )


def evaluate_expr(spark: SparkSession, expression: str, values: Iterable) -> list:
    """Evaluate a SQL expression for each of `values`, exposed as column `x`."""
    return (
        columns(spark, x=list(values)).selectExpr(expression).toArrow()[0].to_pylist()
    )


def create_isolated_session(spark: SparkSession, settings: dict) -> SparkSession:
    """Create a separate session so that `settings` do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(table: str) -> Iterator[None]:
    """Inject a crash between writing and committing `table`, and assert that the job fails."""
    create_marker = files.create_marker

    def create_marker_or_crash(spark: SparkSession, path: str, *content) -> None:
        if f"/{table}/" in path or f"/{table}.versions/" in path:
            raise SimulatedCrash(f"stopped at {table}")
        create_marker(spark, path, *content)

    with patch.object(files, "create_marker", create_marker_or_crash):
        with pytest.raises(Exception, match=f"stopped at {table}"):
            yield
