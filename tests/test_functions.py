"""Test boundary cases of row-level rules against hand-computed expected values."""

from datetime import datetime

import pytest

from forecourt import Rules, schemas
from forecourt.functions import csv_fields, finance, geo, quality
from forecourt.functions.sql import literal
from forecourt.functions.text import is_blank, title_case
from forecourt.operators.cleaning import TITLE_CASE_COLUMNS
from tests.builders import evaluate_expr


def assert_expr_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expr(spark, expression, cases))) == cases


def test_title_case_breaks_words_at_punctuation_but_not_at_apostrophes(spark):
    cases = {
        "ab-c 2.4T d'OR": "Ab-C 2.4t D'or",
        " a\tb\nc_d ": " A\tB\nC_D ",
        "éCLAIR финал": "Éclair Финал",
        "no\u00a0break": "No\u00a0break",
        "a~ b~c~": "A~ B~C~",
        "$0 \\x": "$0 \\X",
        "": "",
        None: None,
    }
    assert_expr_results(spark, title_case("x"), cases)


def test_common_value_lookup_does_not_change_title_case_results(spark):
    common_values = sorted(
        {value for values in TITLE_CASE_COLUMNS.values() for value in values}
    )
    texts = [*common_values, "GAS", "plug-in", "", None]
    assert evaluate_expr(spark, title_case("x", common_values), texts) == evaluate_expr(
        spark, title_case("x"), texts
    )


def test_is_blank_matches_null_empty_and_space_only_strings(spark):
    cases = {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        "\u00a0": False,
        " a ": False,
    }
    assert_expr_results(spark, is_blank("x"), cases)


def test_price_quality_statuses_and_reasons(spark):
    cases = {
        None: ["missing", "Listing price is missing"],
        -1: ["invalid_nonpositive", "Price is zero or negative"],
        0: ["invalid_nonpositive", "Price is zero or negative"],
        1: ["suspiciously_low", "Price is below consumer inventory threshold"],
        499: ["suspiciously_low", "Price is below consumer inventory threshold"],
        500: ["accepted", None],
        1_000_000: ["accepted", None],
        1_000_001: [
            "suspiciously_high",
            "Price exceeds plausible marketplace threshold",
        ],
    }
    assert_expr_results(
        spark,
        f"array({quality.classify_price('x')}, {quality.explain_price('x')})",
        cases,
    )


def test_classifies_fractional_prices(spark):
    low = "suspiciously_low"
    high = "suspiciously_high"
    cases = {0.01: low, 499.99: low, 1_000_000.01: high}
    assert_expr_results(spark, quality.classify_price("x"), cases)


def test_mileage_quality_statuses(spark):
    cases = {
        None: "missing",
        -1: "invalid",
        0: "accepted",
        999_998: "accepted",
        999_999: "suspicious",
    }
    assert_expr_results(spark, quality.classify_mileage("x"), cases)


def test_model_quality_statuses(spark):
    invalid_models = [
        "-",
        "--",
        "/",
        "n/a",
        "na",
        " none ",
        "Unknown",
        "$362.47",
        " *soon*",
        "/ x",
        "(300)",
    ]
    cases = {
        **dict.fromkeys([None, "", " "], "missing"),
        **dict.fromkeys(invalid_models, "invalid"),
        **dict.fromkeys(
            ["---", "2011", "f-150", "nancy", "na\n", "\t$5", "x\n$5"], "accepted"
        ),
    }
    assert_expr_results(spark, quality.classify_model("x"), cases)


def test_rules_accept_custom_or_empty_word_lists(spark):
    custom_rules = Rules(model_placeholders=("T.B.D'",), model_junk_starts=())
    cases = {"t.b.d'": "invalid", "txbxd'": "accepted", "$1": "accepted"}
    assert_expr_results(spark, quality.classify_model("x", custom_rules), cases)
    lenient_rules = Rules(
        model_placeholders=(), model_junk_starts=(), excluded_titles=()
    )
    assert_expr_results(
        spark, quality.classify_model("x", lenient_rules), {"n/a": "accepted"}
    )
    assert_expr_results(
        spark,
        quality.is_excluded_title("x", lenient_rules),
        {"Salvage": False, None: None},
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${env:HOME}", "two\nlines", "%_"]
)
def test_literals_round_trip_through_sql_parser(spark, text):
    assert evaluate_expr(spark, literal(text), [0]) == [text]


def test_monthly_payment(spark):
    payments_by_rate = {0.06: 386.66, 0.0: 333.33, 1e-300: 333.33}
    assert_expr_results(
        spark, finance.monthly_payment("20000", "x", "60"), payments_by_rate
    )
    assert_expr_results(
        spark, finance.monthly_payment("x", "0D", "200"), {201: 1.01, 0: 0.0}
    )


def test_distance_is_correct_across_poles_and_antimeridian(spark):
    point_pairs = [
        [0.0, 179.5, 0.0, -179.5],
        [89.5, 0.0, 89.5, 180.0],
        [0.0, 0.0, 0.0, 180.0],
    ]
    distances = evaluate_expr(
        spark, geo.distance_km("x[0]", "x[1]", "x[2]", "x[3]"), point_pairs
    )
    assert distances == pytest.approx([111.19493, 111.19493, 20015.087])


def test_csv_numeric_parsing_is_strict(spark):
    int_cases = {"7": 7, "-07.0": -7} | dict.fromkeys(
        ["7.00", "+7", " 7", "7\n", "2147483648"]
    )
    assert_expr_results(spark, csv_fields.parse_field("x", schemas.INT), int_cases)
    double_cases = {"-1.5E-2": -0.015, "3": 3.0, ".5": None, "NaN": None, "1d": None}
    assert_expr_results(
        spark, csv_fields.parse_field("x", schemas.DOUBLE), double_cases
    )


def test_csv_timestamps_parse_to_utc_regardless_of_session_time_zone(strained):
    cases = {
        "2024-05-04T12:31:18-0500": datetime(2024, 5, 4, 17, 31, 18),
        "2024-03-10T02:30:00-0030": datetime(2024, 3, 10, 3),
        "2024-01-01T00:00:00+0530": datetime(2023, 12, 31, 18, 30),
        "2023-02-29T00:00:00+0000": None,
        "2024-05-04T12:31:18": None,
    }
    assert_expr_results(strained, csv_fields.parse_field("x", schemas.TIMESTAMP), cases)


def test_leading_ligatures_and_digraphs_use_unicode_title_case(spark):
    assert evaluate_expr(spark, title_case("x"), ["ßeta", "ǆip", "ﬁat"]) == [
        "Sseta",
        "ǅip",
        "Fiat",
    ]
