"""Export a table as size-limited CSV files, for tools with a maximum upload size."""

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    greatest,
    lit,
    octet_length,
    pandas_udf,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.functions.csv_fields import DIALECT
from forecourt.functions.sql import literal
from forecourt.sources import files
from forecourt.sources.published import PublishedFolder
from forecourt.sources.stored import create_empty_df

MAX_PART_BYTES = 240 * 1024 * 1024

MANIFEST = schemas.schema(file=schemas.TEXT, bytes=schemas.LONG, records=schemas.LONG)
_MANIFEST_FOLDER = "_manifest/files"
_PART_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "part-*.csv"}

# An explicit line separator stops the parser from normalizing line breaks inside fields.
_READ_OPTIONS = DIALECT | {"lineSep": "\n"}
# Preserve whitespace and microseconds. Null is written as an empty field, an empty string as "".
_WRITE_OPTIONS = _READ_OPTIONS | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class CsvExport:
    """The current CSV export of a table with `schema`, made up of all CSV files under `path`.

    The files and their manifest are published as a unit, so an interrupted write leaves the
    previous export in place. See `PublishedFolder` for how replaced exports are handled.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = schemas.RAW_LISTINGS
    ):
        self._spark = spark
        self._path = files.qualify_path(spark, path)
        self._schema = schema

    def write(self, df: DataFrame, max_bytes: int = MAX_PART_BYTES) -> DataFrame:
        """Overwrite the export with `df` and return its manifest.

        Every file contains the header and complete records, and stays within `max_bytes` unless a
        single record is larger. Each task assigns its own rows to files and counts them while
        writing, which avoids both a shuffle and rereading the output.
        """
        columns = self._schema.names
        max_data_bytes = max_bytes - len(",".join(columns).encode()) - 1
        # The newline takes one byte, and a record consisting of a single null is written as "".
        csv_record = to_csv(struct(*columns), _WRITE_OPTIONS)
        record_bytes = greatest(octet_length(csv_record) + 1, lit(3))
        record_counts = _create_part_count_accumulator(self._spark)
        output_df = df.select(
            *columns,
            _assign_part_numbers(record_bytes, max_data_bytes, record_counts).alias(
                "part"
            ),
        )
        with PublishedFolder(self._spark, self._path).publishing() as staging_path:
            output_df.write.partitionBy("part").options(**_WRITE_OPTIONS).csv(
                staging_path, header=True
            )
            self._describe(staging_path, record_counts.value).write.parquet(
                f"{staging_path}/{_MANIFEST_FOLDER}"
            )
        return self.manifest()

    def manifest(self) -> DataFrame:
        """Return the files of the current export with their sizes in bytes and record counts."""
        if not files.exists(
            self._spark, manifest_path := f"{self._path}/{_MANIFEST_FOLDER}"
        ):
            return create_empty_df(self._spark, MANIFEST)
        return self._spark.read.schema(MANIFEST).parquet(manifest_path)

    def read(self) -> DataFrame:
        """Read the rows of the current export exactly as they were written."""
        if not files.exists(self._spark, self._path):
            return create_empty_df(self._spark, self._schema)
        # Spark reads "" as null by default. A unique `nullValue` sentinel preserves empty strings.
        reader = self._spark.read.options(
            **_READ_OPTIONS, nullValue=uuid4().hex, mode="FAILFAST"
        )
        return reader.csv(self._path, self._schema, header=True, **_PART_FILE_OPTIONS)

    def _describe(self, staging_path: str, record_counts: dict[int, int]) -> DataFrame:
        """Build the manifest for the files in `staging_path`, using their final published paths."""
        if not record_counts:
            return create_empty_df(self._spark, MANIFEST)
        files_df = self._spark.read.options(**_PART_FILE_OPTIONS).load(
            staging_path, "binaryFile"
        )
        counts_table = pa.table(
            {"part": list(record_counts), "records": list(record_counts.values())}
        )
        return (
            files_df.selectExpr(
                f"{literal(self._path)} || '/' || substring_index(path, '/', -2) AS file",
                "length AS bytes",
                r"bigint(regexp_extract(path, r'/part=(\d+)/[^/]*$')) AS part",
            )
            .join(self._spark.createDataFrame(counts_table), "part")
            .select(*MANIFEST.names)
        )


def _create_part_count_accumulator(spark: SparkSession) -> Accumulator:
    class UpsertAccumulatorParam(AccumulatorParam):
        """Overwrite counts by key so that task retries do not double-count records."""

        def zero(self, value: dict) -> dict:
            return {}

        def addInPlace(self, acc: dict, updates: dict) -> dict:
            acc.update(updates)
            return acc

    return spark.sparkContext.accumulator({}, UpsertAccumulatorParam())


def _assign_part_numbers(
    record_bytes: Column, max_data_bytes: int, record_counts: Accumulator
) -> Column:
    """Assign part numbers to a task's rows in order, filling each part up to `max_data_bytes`."""

    @pandas_udf("long")
    def assign_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        part_id = TaskContext.get().partitionId() << 32
        used_bytes = 0
        record_count = 0
        for record_sizes in batches:
            offsets = np.cumsum(np.append(0, record_sizes.to_numpy(np.int64)))
            part_ids = np.empty(len(record_sizes), np.int64)
            start = 0
            while start < len(part_ids):
                max_stop = (
                    np.searchsorted(
                        offsets,
                        offsets[start] + max_data_bytes - used_bytes,
                        side="right",
                    )
                    - 1
                )
                if max_stop <= start and used_bytes:
                    part_id = part_id + 1
                    used_bytes = 0
                    record_count = 0
                    continue
                stop = max(max_stop, start + 1)
                part_ids[start:stop] = part_id
                record_count += int(stop - start)
                record_counts.add({part_id: record_count})
                used_bytes = used_bytes + offsets[stop] - offsets[start]
                start = stop
            yield pd.Series(part_ids)

    return assign_parts.asNondeterministic()(record_bytes)
