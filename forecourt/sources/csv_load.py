"""Load CSV exports of advertisements record by record, so a malformed record cannot affect others.

Records follow `schemas.CSV_RECORDS`, with each file's header as record 0.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_csv

from forecourt import schemas
from forecourt.functions.csv_fields import DIALECT, is_well_formed, parse_field
from forecourt.functions.sql import any_of, with_sql_columns, literal, aliased_columns
from forecourt.scale.joins import union_all, semi_join, anti_join
from forecourt.sources.csv_files import read_first_lines, read_csv_records
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.stored import StoredTable, create_empty_df
from forecourt.sources.tables import require_columns

COLUMNS = tuple(schemas.ADVERTISEMENT.names)
HEADER = ",".join(COLUMNS)
ORIGIN_SCHEMA = schemas.CSV_RECORDS[:-1]

# `from_csv` treats U+FFFF as a line ending and leaks the text after it into the next record.
# Replace it with a unique placeholder before parsing and restore it afterwards.
_RESERVED_CHAR = "'\\uFFFF'"
_RESERVED_CHAR_PLACEHOLDER = literal(f"<{uuid4().hex}>")

_NON_STRING_TYPES = {
    f.name: f.dataType for f in schemas.ADVERTISEMENT if f.dataType != schemas.TEXT
}


def scan_listings_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read well-formed CSV files as typed advertisements, using each file's header and line ending.

    This is the fast path: one task per file and no shuffle, but also no record validation. For
    exports that may be malformed or consist of a few huge files, use `CsvLandingZone.load_files`.
    """
    paths_by_header = defaultdict(list)
    for file_name, header in read_first_lines(spark, paths).collect():
        paths_by_header[header].append(
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file_name))
        )

    cast_exprs = {
        name: parse_field(f"`{name}`", dtype)
        for name, dtype in _NON_STRING_TYPES.items()
    }
    parts = [create_empty_df(spark, schemas.ADVERTISEMENT)]
    for header, file_paths in paths_by_header.items():
        # When Spark auto-detects the line separator, it also normalizes line breaks inside fields.
        line_sep = "\r\n" if header.endswith("\r") else "\n"
        reader = spark.read.options(**DIALECT, lineSep=line_sep, mode="FAILFAST")
        raw_df = reader.csv(
            file_paths,
            _build_string_schema(_parse_header(header, file_paths[0])),
            header=True,
        )
        parts.append(
            raw_df.selectExpr(
                *(f"{cast_exprs.get(name, name)} AS {name}" for name in COLUMNS)
            )
        )
    return union_all(parts)


def parse_records(records_df: DataFrame) -> DataFrame:
    """Return each record with its source metadata and either its typed columns or `rejected_text`.

    Empty and unparseable fields become null; `has_unreadable_value` flags the latter.
    """
    return _with_parse_flags(records_df).selectExpr(
        *ORIGIN_SCHEMA.names,
        *COLUMNS,
        "if(well_formed, NULL, csv_text) AS rejected_text",
        "has_unreadable_value",
    )


def csv_load_report(records_df: DataFrame) -> DataFrame:
    """Report header validity and the total, loaded and rejected record counts for each file."""
    by_file = _with_parse_flags(records_df).groupBy("file_name")
    return by_file.agg(
        *aliased_columns(
            header_ok=f"bool_or(record_no = 0 AND csv_text = {literal(HEADER)})",
            records="count_if(record_no != 0)",
            loaded="count_if(record_no != 0 AND well_formed)",
            rejected="count_if(record_no != 0 AND NOT well_formed)",
            with_unreadable_value="count_if(record_no != 0 AND has_unreadable_value)",
        )
    )


class CsvLandingZone:
    """A landing zone for CSV exports, made up of two stored tables under `folder`.

    `listings` has the raw listing columns plus source metadata, so a build can use it as its input.
    `rejected` quarantines the records that don't have the expected fields.
    """

    def __init__(self, spark: SparkSession, folder: str):
        listings_schema = schemas.schema(schemas.RAW_LISTINGS, ORIGIN_SCHEMA)
        self.listings = StoredTable(spark, f"{folder}/listings", listings_schema)
        self.rejected = StoredTable(spark, f"{folder}/rejected", schemas.CSV_RECORDS)

    def load(self, records_df: DataFrame, field_names: Sequence[str] = COLUMNS) -> None:
        """Append the records of complete files, with `field_names` giving the column order.

        Each table skips the files it has already loaded, so an interrupted load is safe to retry.
        """
        records_df = records_df.filter("record_no != 0")
        well_formed = is_well_formed("csv_text", len(field_names))
        self.rejected.append(
            _exclude_loaded_files(self.rejected, records_df).filter(
                f"NOT {well_formed}"
            )
        )
        parsed_df = _parse_fields(
            _exclude_loaded_files(self.listings, records_df).filter(well_formed),
            "csv_text",
            field_names,
        )
        self.listings.append(
            with_sql_columns(
                parsed_df, loaded_at="convert_timezone('UTC', localtimestamp())"
            )
        )

    def load_files(self, paths: str | Sequence[str]) -> None:
        """Load the CSV files at `paths` that aren't loaded yet, matching columns by header name.

        Matching ignores column order, case and extra columns. If any header is missing a required
        column, nothing is loaded.
        """
        with scratch_scope():
            new_records_df = read_csv_records(
                self.listings.spark, paths, skip=self.listings.read()
            )
            records_df = materialize(new_records_df)
            headers_df = records_df.filter("record_no = 0")
            for header, field_names in _parse_headers(headers_df).items():
                matching_files_df = headers_df.filter(col("csv_text") == header)
                self.load(
                    semi_join(records_df, matching_files_df, ["file_name"]), field_names
                )

    def advertisements(self) -> DataFrame:
        """Return the loaded rows with only the export's columns."""
        return self.listings.read().selectExpr(*COLUMNS)


def _parse_headers(headers_df: DataFrame) -> dict[str, list[str]]:
    """Map each distinct header to its column names, failing fast on a missing or invalid header."""
    distinct_headers = (
        headers_df.groupBy("csv_text").agg(F.min("file_name")).toLocalIterator()
    )
    return {
        header: _parse_header(header, sample_file)
        for header, sample_file in distinct_headers
    }


def _parse_header(header: str, file_name: str) -> list[str]:
    field_names = next(csv.reader([header.lower()]))
    require_columns(field_names, schemas.ADVERTISEMENT, file_name)
    return field_names


def _build_string_schema(field_names: Sequence[str]) -> str:
    """Build an all-string DDL schema, with placeholder names for fields not in `COLUMNS`."""
    names_by_index = {field_names.index(name): name for name in COLUMNS}
    return ", ".join(
        f"`{names_by_index.get(i, f'ignored_{i}')}` string"
        for i in range(len(field_names))
    )


def _exclude_loaded_files(table: StoredTable, records_df: DataFrame) -> DataFrame:
    return anti_join(records_df, table.read(), ["file_name"])


def _with_parse_flags(records_df: DataFrame) -> DataFrame:
    flagged_df = with_sql_columns(
        records_df, well_formed=is_well_formed("csv_text", len(COLUMNS))
    )
    parsed_df = _parse_fields(flagged_df, "if(well_formed, csv_text, NULL)", COLUMNS)
    has_parse_error = any_of(
        f"{name} IS NULL AND fields.{name} IS NOT NULL" for name in _NON_STRING_TYPES
    )
    return with_sql_columns(parsed_df, has_unreadable_value=has_parse_error)


def _parse_fields(
    records_df: DataFrame, record_expr: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse a well-formed or null `record_expr` into a `fields` struct of strings and typed columns."""
    escaped_record = expr(
        f"replace({record_expr}, {_RESERVED_CHAR}, {_RESERVED_CHAR_PLACEHOLDER})"
    )
    column_exprs = {
        name: f"replace(fields.{name}, {_RESERVED_CHAR_PLACEHOLDER}, {_RESERVED_CHAR})"
        for name in COLUMNS
    }
    column_exprs |= {
        name: parse_field(f"fields.{name}", dtype)
        for name, dtype in _NON_STRING_TYPES.items()
    }
    fields = from_csv(escaped_record, _build_string_schema(field_names), DIALECT)
    return with_sql_columns(records_df.withColumn("fields", fields), **column_exprs)
