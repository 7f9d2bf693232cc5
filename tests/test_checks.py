"""Test that each data quality check fails on invalid data and passes on valid data."""

import math

import pytest

from forecourt import schemas
from forecourt.operators import checks
from tests.builders import make_df, collect_sorted

VALID_ROW = {
    "listing_id": 1,
    "listing_price": 500,
    "vin": "A",
    "make": " ",
    "mileage": 0,
    "title_status": "Salvage ",
    "latitude": 90.0,
    "longitude": -180.0,
    "record_resolution": "updated",
}
INVALID_VALUES = {
    "listing_price": 0,
    "title_status": "Salvage",
    "latitude": 91.0,
    "record_resolution": "x",
}


def run_data_tests(spark, rows, tests):
    df = make_df(spark, schemas.ACCEPTED_LISTING, rows)
    return checks.data_test_report(dict.fromkeys(checks.REQUIRED_COLUMNS, df), tests)


@pytest.mark.parametrize(
    "tests", [checks.standard_tests(), checks.extra_inventory_tests()]
)
def test_clean_data_passes(spark, tests):
    assert checks.all_passed(run_data_tests(spark, [VALID_ROW], tests))


def test_each_check_reports_one_violation(spark):
    tests = checks.standard_tests() + checks.extra_inventory_tests()
    report_df = run_data_tests(
        spark, [VALID_ROW, VALID_ROW | INVALID_VALUES, {}], tests
    )
    assert collect_sorted(report_df, "violations", "passed") == [(1, False)] * 18
    assert not checks.all_passed(report_df)


def test_coordinate_check_validates_only_non_null_values(spark):
    coordinates = [
        (90, -180),
        (None, None),
        (91, 0),
        (0, -181),
        (None, 181),
        (math.nan, 0),
    ]
    rows = [
        {"listing_id": id, "latitude": lat, "longitude": lon}
        for id, (lat, lon) in enumerate(coordinates)
    ]
    violations_df = checks.check_coordinates(
        make_df(spark, schemas.ACCEPTED_LISTING, rows)
    )
    assert collect_sorted(violations_df, "listing_id") == [(2,), (3,), (4,), (5,)]


def test_not_null_check_reports_one_row_per_null_value(spark):
    df = make_df(
        spark,
        schemas.ACCEPTED_LISTING,
        [VALID_ROW, VALID_ROW | {"vin": None, "make": None}],
    )
    violations_df = checks.check_not_null(df, checks.REQUIRED_COLUMNS["listing_fact"])
    assert collect_sorted(violations_df, "column_name") == [("make",), ("vin",)]
