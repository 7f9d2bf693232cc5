"""Helpers for comparing Spark results against DuckDB reference queries."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.schemas import SOURCE_TABLES
from forecourt.sources.tables import table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SOURCE_TABLES:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(query))


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = result_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
