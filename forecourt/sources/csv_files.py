"""Split CSV files of any size into records in parallel.

Quoted fields can contain line breaks, so Spark's CSV reader must read each such file in a single
task, and one unclosed quote breaks the parse. This module reads the files as line-delimited text
instead. A task cannot know whether its split starts inside a quoted field, but it resynchronizes on
a record boundary after a few lines and assembles records from there. Only the lines around split
boundaries are shuffled, and they are then assembled in the same way.
"""

import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt import schemas
from forecourt.functions.csv_fields import closes_record, opens_field, stays_in_field
from forecourt.functions.sql import with_sql_columns
from forecourt.scale.joins import skew_safe_join, anti_join
from forecourt.scale.ordered import ROW_NUMBER, with_window_measures
from forecourt.sources.scratch import materialize

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_BYTES = 4 << 20
_LINES_PER_FILE = 2**40
_ROWS_PER_BATCH = 2000

# Output of parsing a split. A 'record' is complete; 'head' and 'tail' are lines at the split's start
# and end boundaries. The last fragment holds the line count, and is 'settled' if the parser
# resynchronized within the split or 'unsettled' otherwise.
_FRAGMENT_SCHEMA = schemas.schema(
    file_no=schemas.LONG,
    split=schemas.LONG,
    commas=schemas.INT,
    kind=schemas.TEXT,
    line_no=schemas.LONG,
    line=schemas.BINARY,
)


class _Line(NamedTuple):
    number: int
    text: bytes
    opens: bool
    stays: bool
    closes: bool

    def commas(self, starts_quoted: bool) -> int:
        """Count the commas outside quoted fields."""
        return b"".join(self.text.split(b'"')[starts_quoted::2]).count(b",")


def read_csv_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    skip: DataFrame | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read UTF-8 CSV files as `schemas.CSV_RECORDS`, excluding any `file_name` in `skip`.

    `record_no` is the record's starting line, with the header as line 0, and `record_id` follows
    file name order. Multiple lines form one record only if together they match the header's field
    count and fit in `max_record_bytes`. Otherwise the first line is emitted as its own record and
    the rest are reparsed, so an unclosed quote never consumes a valid record.
    """
    headers_df = read_first_lines(spark, paths)
    if skip is not None:
        headers_df = anti_join(headers_df, skip, ["file_name"])
    commas = """length(regexp_replace(line, '"[^"]*"|[^,]', '')) AS commas"""
    files_df = with_window_measures(
        headers_df.selectExpr("file_name", commas),
        [],
        ["file_name"],
        file_no=ROW_NUMBER,
    )
    # Safe to broadcast: one row per file is smaller than the file index Spark uses to plan the scan.
    files_df = broadcast(materialize(files_df))

    def parse_split_lines(lines: Iterator[_Line], commas: int) -> Iterator[tuple]:
        return _parse_split(lines, _RecordAssembler(commas, max_record_bytes))

    def parse_boundary_lines(lines: Iterator[_Line], commas: int) -> Iterator[tuple]:
        assembler = _RecordAssembler(commas, max_record_bytes)
        for line in lines:
            yield from assembler.add(line)
        yield from (("record", line.number, line.text) for line in assembler.held)

    lines_df = with_sql_columns(
        _read_lines(spark, paths).join(files_df, "file_name"), line_no="0L"
    )
    fragments_df = materialize(_map_splits(lines_df, parse_split_lines))

    running_window = "OVER (PARTITION BY file_no ORDER BY split)"
    splits_df = fragments_df.where("kind IN ('settled', 'unsettled')").selectExpr(
        "file_no",
        "split",
        f"sum(line_no) {running_window} - line_no AS first_line",
        f"count_if(kind = 'settled') {running_window} - int(kind = 'settled') AS seam",
    )
    fragments_df = with_sql_columns(
        skew_safe_join(fragments_df, materialize(splits_df), ["file_no", "split"]),
        line_no="first_line + line_no",
        split="seam + int(kind = 'tail')",
    )
    boundary_lines_df = fragments_df.where("kind IN ('head', 'tail')").repartition(
        "file_no", "split"
    )
    reassembled_df = _map_splits(
        boundary_lines_df.sortWithinPartitions("file_no", "line_no"),
        parse_boundary_lines,
    )
    records_df = (
        fragments_df.where("kind = 'record'")
        .select(*_FRAGMENT_SCHEMA.names)
        .union(reassembled_df)
    )
    return records_df.join(files_df, "file_no").selectExpr(
        f"file_no * {_LINES_PER_FILE} + line_no AS record_id",
        "file_name",
        "line_no AS record_no",
        r"string(substring(line, 1, length(line) - int(endswith(line, x'0D')))) AS csv_text",
    )


def read_first_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return each `file_name` with its first `line`, keeping the CR of a CRLF line ending."""

    def take_first_line_per_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_file = None
        for batch in batches:
            for file_name in batch["file_name"].unique():
                if file_name != previous_file:
                    yield batch.slice(batch["file_name"].index(file_name).as_py(), 1)
                previous_file = file_name

    first_splits_df = _read_lines(spark, paths).where("split = 0").drop("split")
    return first_splits_df.mapInArrow(take_first_line_per_file, first_splits_df.schema)


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def _map_splits(
    lines_df: DataFrame, parse_lines: Callable[..., Iterable[tuple]]
) -> DataFrame:
    """Stream each split's lines through `parse_lines`. The lines must already be in order."""
    arrow_schema = to_arrow_schema(_FRAGMENT_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            [column.to_numpy(False).tolist() for column in batch] for batch in batches
        )
        rows = (
            row
            for table in tables
            for row in zip(zip(*table[:3]), map(_Line, *table[3:]))
        )
        fragments = (
            split_key + fragment
            for split_key, split_rows in groupby(rows, key=lambda row: row[0])
            for fragment in parse_lines(
                (line for _, line in split_rows), commas=split_key[-1]
            )
        )
        while chunk := list(islice(fragments, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    flag_exprs = (
        predicate("string(line)")
        for predicate in (opens_field, stays_in_field, closes_record)
    )
    flagged_df = lines_df.selectExpr(
        "file_no", "split", "commas", "line_no", "binary(line)", *flag_exprs
    )
    return flagged_df.toDF("file_no", "split", "commas", *_Line._fields).mapInArrow(
        parse_batches, _FRAGMENT_SCHEMA
    )


class _RecordAssembler:
    """Assemble lines into records, buffering incomplete ones. Input must start at a record boundary."""

    def __init__(self, commas: int, max_bytes: int):
        self.max_bytes = max_bytes
        self.held: deque[_Line] = deque()
        self._wanted_commas = commas
        self._bytes = self._later_commas = 0

    def add(self, line: _Line) -> Iterator[tuple]:
        """Buffer `line` and yield any records that are now known to be complete."""
        if self.held:
            self._later_commas += line.commas(starts_quoted=True)
        self.held.append(line)
        self._bytes += len(line.text) + 1
        while self.held:
            first = self.held[0]
            if first.opens and self._bytes <= self.max_bytes:
                if first is line or line.stays:
                    return
                commas = first.commas(starts_quoted=False) + self._later_commas
                if line.closes and commas == self._wanted_commas:
                    yield "record", first.number, b"\n".join(
                        part.text for part in self.held
                    )
                    self.held.clear()
                    self._bytes = self._later_commas = 0
                    return
            yield "record", first.number, self.held.popleft().text
            self._bytes -= len(first.text) + 1
            if self.held:
                self._later_commas -= self.held[0].commas(starts_quoted=True)


def _parse_split(
    lines: Iterator[_Line], assembler: _RecordAssembler
) -> Iterator[tuple]:
    """Yield the fragments of one split, marking lines as 'head' until a record boundary is certain."""
    is_synced = False
    bytes_since_open_quote = 0
    line_count = 0
    for line in lines:
        if is_synced:
            yield from assembler.add(_Line(line_count, *line[1:]))
        else:
            yield "head", line_count, line.text
            bytes_since_open_quote = (
                0 if line.opens else bytes_since_open_quote + len(line.text) + 1
            )
            is_synced = (
                not (line.opens or line.stays)
                or bytes_since_open_quote > assembler.max_bytes
            )
        line_count += 1
    yield from (("tail", line.number, line.text) for line in assembler.held)
    yield "settled" if is_synced else "unsettled", line_count, None
