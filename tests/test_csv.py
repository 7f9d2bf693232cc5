"""Tests for CSV ingestion and export. All malformed records are synthetic."""

import csv
import io
import re
from pathlib import Path
from random import Random

import pytest

from forecourt import schemas
from forecourt.plans.merge import AdvertisementTable
from forecourt.sources.csv_export import CsvExport
from forecourt.sources.csv_files import read_csv_records
from forecourt.sources.csv_load import (
    COLUMNS,
    HEADER,
    CsvLandingZone,
    scan_listings_csv,
)
from forecourt.sources.tables import MissingColumnsError, read_table
from tests.awkward_tables import csv_field
from tests.builders import (
    ad,
    bag,
    make_df,
    collect_sorted,
    create_isolated_session,
    stop_before_commit,
)


def record(**fields) -> str:
    return ",".join(csv_field(str(fields.get(name, ""))) for name in COLUMNS)


def delivery(spark, **files):
    rows = [
        (file_name, *line)
        for file_name, records in files.items()
        for line in enumerate([HEADER, *records])
    ]
    columns = schemas.CSV_RECORDS.names
    numbered_rows = [
        dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(rows)
    ]
    return make_df(spark, schemas.CSV_RECORDS, numbered_rows)


def generate_edge_case_texts(
    count: int, characters: str = 'ab""",,\\ \t\n\n\r#é🚗\0\ufeff\uffff'
) -> list[str]:
    rng = Random(1)
    return ["".join(rng.choices(characters, k=rng.randint(1, 7))) for _ in range(count)]


def test_load_preserves_arbitrary_text(spark, tmp_path):
    texts = [*generate_edge_case_texts(3000), 'a "long" one,\n' * 20_000]
    landing = CsvLandingZone(spark, str(tmp_path))
    records = [record(id=id, description=text) for id, text in enumerate(texts)]
    landing.load(delivery(spark, a=records))
    assert collect_sorted(landing.advertisements(), "id", "description") == list(
        enumerate(texts)
    )


def test_load_is_idempotent_and_stores_rejected_records(spark, tmp_path):
    landing = CsvLandingZone(spark, f"{tmp_path}/landing")
    files = {"a": [record(id=1), '2,"cut off', record(id=1)], "only_rejects": [""]}
    with stop_before_commit("landing"):
        landing.load(delivery(spark, **files))
    landing.load(delivery(spark, **files))
    landing.load(delivery(spark, **files, b=[record(id=3)]))
    assert collect_sorted(landing.advertisements(), "id") == [(1,), (1,), (3,)]
    rejected_rows = collect_sorted(
        landing.rejected.read(), "file_name", "record_no", "csv_text"
    )
    assert rejected_rows == [("a", 2, '2,"cut off'), ("only_rejects", 1, "")]


def test_load_files_uses_per_file_headers_and_skips_loaded_files(spark, tmp_path):
    reordered_columns = ["url", *(name.upper() for name in reversed(COLUMNS)), "url"]
    reordered_record = ",".join(
        {"ID": "2", "VIN": '"b\n"'}.get(name, "") for name in reordered_columns
    )
    landing = CsvLandingZone(spark, f"{tmp_path}/landing")
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{record(id=1, vin='a')}")
    landing.load_files(f"{tmp_path}/*.csv")
    (tmp_path / "b.csv").write_text(
        f"{','.join(reordered_columns)}\n{reordered_record}"
    )
    (tmp_path / "c.csv").write_text(f"{HEADER}\n{record(id=3, vin='c')}")
    landing.load_files(f"{tmp_path}/*.csv")
    assert collect_sorted(landing.advertisements(), "id", "vin") == [
        (1, "a"),
        (2, "b\n"),
        (3, "c"),
    ]

    (tmp_path / "d.csv").write_text(HEADER.replace("odometer", "miles"))
    with pytest.raises(MissingColumnsError, match="d.csv lacks the columns odometer"):
        landing.load_files(f"{tmp_path}/*.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_across_input_splits(strained, tmp_path, line_end):
    texts = generate_edge_case_texts(1500, 'ab""",,\\ \n\n\r#é')
    records = [",".join(map(csv_field, texts[i : i + 3])) for i in range(0, 1500, 3)]
    records = [HEADER, *(fields + "," * 17 for fields in records)]
    (tmp_path / "a.csv").write_bytes(("\ufeff" + line_end.join(records)).encode())
    (tmp_path / "b.csv").write_bytes(f"{HEADER}{line_end}last{line_end}".encode())
    conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.forecourt.rowsPerSlice": 300,
    }
    actual = collect_sorted(
        read_csv_records(create_isolated_session(strained, conf), str(tmp_path))
    )
    assert [text for *_, text in actual] == [*records, HEADER, "last"]
    assert [record_no for _, _, record_no, text in actual if text == HEADER] == [0, 0]


@pytest.mark.parametrize("line_ends", [("\n", "\n"), ("\r\n", "\r\n"), ("\r\n", "\n")])
def test_scans_well_formed_part_files_into_typed_dataframe(spark, tmp_path, line_ends):
    texts = generate_edge_case_texts(400)
    records = [
        f"x,{record(id=f'{id}.0', description=text)}" for id, text in enumerate(texts)
    ]
    for part, line_end in enumerate(line_ends):
        lines = [f"url,{HEADER.upper()}", *records[part::2], ""]
        (tmp_path / f"part [{part}].csv").write_bytes(line_end.join(lines).encode())
    listings_df = scan_listings_csv(spark, str(tmp_path))
    assert listings_df.schema == schemas.ADVERTISEMENT
    assert collect_sorted(listings_df, "id", "description") == list(enumerate(texts))


def test_stray_or_unclosed_quote_does_not_corrupt_other_records(spark, tmp_path):
    records = [
        "h,h",
        '1,18" rims',
        "2,plain",
        '3,"cut off',
        "4,plain",
        '5,"two\nlines"',
        '6,"end',
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    actual = collect_sorted(
        read_csv_records(spark, str(tmp_path)), "record_no", "csv_text"
    )
    assert actual == list(zip([0, 1, 2, 3, 4, 5, 7], records))


def test_loads_valid_records_between_unclosed_and_stray_quotes(strained, tmp_path):
    valid = [record(id=id) for id in range(100)]
    malformed = [
        '2,"cut off',
        record(id=3, description="rims").replace("rims", 'rims 18"'),
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, malformed[0], *valid, malformed[1]])
    )
    session = create_isolated_session(
        strained, {"spark.sql.files.maxPartitionBytes": 500}
    )
    landing = CsvLandingZone(session, f"{tmp_path}/landing")
    landing.load_files(f"{tmp_path}/a.csv")
    assert collect_sorted(landing.advertisements(), "id") == [
        (id,) for id in range(100)
    ]
    assert collect_sorted(landing.rejected.read(), "record_no", "csv_text") == list(
        zip([1, 102], malformed)
    )


@pytest.mark.parametrize(("split_bytes", "record_bytes"), [(97, 10**6), (211, 30)])
def test_parallel_read_matches_sequential_parse_on_malformed_input(
    spark, tmp_path, split_bytes, record_bytes
):
    lines = [
        "a,b",
        *"".join(Random(2).choices('aaa"",\n\n', k=4000)).split("\n"),
        "end",
    ]
    field_pattern = '(?:"(?:[^"]|"")*"|[^",\\n]*)'
    expected, start = [], 0
    while start < len(lines):
        spans = ("\n".join(lines[start:end]) for end in range(start + 1, start + 60))
        valid_spans = (
            s
            for s in spans
            if len(s) < record_bytes
            and re.fullmatch(f"{field_pattern},{field_pattern}", s)
        )
        expected.append((start, next(valid_spans, lines[start])))
        start += expected[-1][1].count("\n") + 1

    (tmp_path / "a.csv").write_text("\n".join(lines))
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    )
    records_df = read_csv_records(session, str(tmp_path), max_record_bytes=record_bytes)
    assert collect_sorted(records_df, "record_no", "csv_text") == expected
    assert len(expected) < len(lines)


def test_export_fills_valid_part_files_up_to_size_limit(spark, awkward_dir, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}
    )
    extra_ads = [
        ad(0, description=text)
        for text in [*generate_edge_case_texts(2000), "é" * 10_000, "é" * 10_000]
    ]
    listings_df = read_table(session, awkward_dir, "raw_listings")
    listings_df = listings_df.union(make_df(session, schemas.RAW_LISTINGS, extra_ads))
    export = CsvExport(session, str(tmp_path))
    manifest = export.write(listings_df.coalesce(2), max_bytes=20_000).collect()

    assert bag(export.read()) == bag(listings_df)
    manifest_paths = {Path(part.file.removeprefix("file:")) for part in manifest}
    assert manifest_paths == set(tmp_path.rglob("*.csv"))
    for part in manifest:
        content = Path(part.file.removeprefix("file:")).read_bytes()
        header, *records = csv.reader(
            io.StringIO(content.decode(), newline=""), strict=True
        )
        assert header == schemas.RAW_LISTINGS.names
        assert (len(content), len(records)) == (part.bytes, part.records)
        assert part.bytes <= 20_000 or part.records == 1
    assert sum(part.bytes > 20_000 for part in manifest) == 2
    assert sum(part.bytes < 18_000 for part in manifest) <= 3


def test_export_replaces_previous_version_only_on_commit(spark, tmp_path):
    export = CsvExport(spark, f"{tmp_path}/export")
    export.write(make_df(spark, schemas.RAW_LISTINGS, [ad(1)]))
    with stop_before_commit("export"):
        export.write(make_df(spark, schemas.RAW_LISTINGS, [ad(2)]))
    assert collect_sorted(export.read(), "id") == [(1,)]
    export.write(make_df(spark, schemas.RAW_LISTINGS, [ad(3)]))
    assert collect_sorted(export.read(), "id") == [(3,)]
    files_on_disk = [(f"file:{path}",) for path in tmp_path.glob("export/**/*.csv")]
    assert files_on_disk == collect_sorted(export.manifest(), "file")


def test_merge_is_atomic_retryable_and_idempotent(spark, tmp_path):
    table = AdvertisementTable(spark, str(tmp_path))
    existing_rows = [{"id": id, "price": 5} for id in (1, 2, 3)]
    table.initialize(make_df(spark, schemas.RAW_LISTINGS, existing_rows))
    batch = [
        record(id=2, price=5),
        record(id=3, price=9),
        record(id=3),
        record(id=4),
        record(),
        "x",
    ]
    with stop_before_commit("advertisements"):
        table.merge("monday", delivery(spark, a=batch))
    assert collect_sorted(table.read("monday"), "id", "price") == [
        (1, 5),
        (2, 5),
        (3, 5),
    ]

    table.merge("monday", delivery(spark, a=batch))
    assert collect_sorted(table.read("monday"), "id", "price", "merge_action") == [
        (1, 5, "unchanged"),
        (2, 5, "unchanged"),
        (3, None, "updated"),
        (4, None, "inserted"),
    ]
    assert collect_sorted(table.rows_without_id("monday"), "record_no") == [(5,)]
    assert collect_sorted(table.rejected_records("monday")) == [("a", 6, "x")]

    table.merge("tuesday", delivery(spark, a=batch))
    assert bag(table.read("tuesday"), "merge_action") == {("unchanged",): 4}
