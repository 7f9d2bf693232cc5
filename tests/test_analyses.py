"""Tests for the analysis operators on small, hand-verifiable inputs. All data is synthetic."""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import pytest

from forecourt import schemas
from forecourt.operators import history, peers, search, suggestions
from forecourt.operators.identity import vehicle_identity_clusters
from forecourt.operators.price_bounds import clipped_price_bounds
from tests.builders import ad, make_datasets, make_review, make_df, collect_sorted


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def listings(spark, columns: str, *rows: tuple, **common_fields):
    records = [dict(zip(columns.split(), row)) | common_fields for row in rows]
    return make_df(spark, schemas.ACCEPTED_LISTING, records)


def test_price_summary_sorts_null_dates_first(spark):
    prices = (day(30), 22_500), (None, 25_000), (day(0), 24_000)
    df = listings(spark, "posting_date listing_price", *prices, vin="A")
    assert collect_sorted(history.vin_price_summary(df)) == [
        (
            "A",
            3,
            pytest.approx(23_833.333),
            22_500,
            25_000,
            25_000,
            22_500,
            day(0),
            day(30),
        )
    ]


def test_price_alternations_can_overlap_and_must_end_within_a_week(spark):
    prices = [(day(0), 900), (day(1), 800), (day(1), 800), (day(7), 900), (day(8), 800)]
    df = listings(
        spark, "posting_date listing_price", *prices, (day(14.1), 900), vin="A"
    )
    assert collect_sorted(history.alternating_prices(df)) == [
        ("A", 2, 800, 900, day(0), day(8))
    ]


def test_odometer_rollbacks_do_not_compare_readings_with_same_timestamp(spark):
    readings = (day(0), 9000), (day(0), 1000), (day(1), 8000), (day(2), 7999)
    df = listings(spark, "posting_date mileage", *readings, vin="A")
    assert collect_sorted(history.odometer_rollbacks(df)) == [
        ("A", day(2), 7999, None, 9000, 1001)
    ]


def test_month_end_inventory_counts_vehicle_only_in_latest_state(spark):
    postings = (
        ("A", day(0), "CO", 600),
        ("B", day(9), "TX", 800),
        ("A", day(70), "TX", 1000),
    )
    df = listings(spark, "vin posting_date state listing_price", *postings)
    assert collect_sorted(history.inventory_month_end(df)) == [
        (date(2024, 1, 1), "CO", 1, 1, 600),
        (date(2024, 1, 1), "TX", 1, 1, 800),
        (date(2024, 3, 1), "TX", 2, 0, 900),
    ]


def test_comparable_vehicles_break_ties_by_vin_in_both_directions(spark):
    cars = [*((vin, 100) for vin in "BDEFG"), ("X", 110), ("C", 120)]
    df = listings(spark, "vin mileage", *cars, make="Kia", model="Rio", year=2015)
    actual = collect_sorted(peers.comparable_vehicles(df), "vin", "place", "peer_vin")
    peers_by_vin = {
        vin: "".join(row[2] for row in actual if row[0] == vin) for vin in "BGXC"
    }
    assert peers_by_vin == {"B": "DEF", "G": "BDE", "X": "BCD", "C": "XBD"}


def test_depreciation_recovers_known_factors(spark):
    cars = [
        (2025 - age, 10_000 * miles, int(900_000 * 0.9**age * 0.97**miles))
        for age, miles in product(range(4), range(3))
    ]
    df = listings(spark, "year mileage listing_price", *cars, make="Kia", model="Rio")
    fits = collect_sorted(peers.depreciation_by_model(df))
    assert [fit[:4] for fit in fits] == [
        ("make", "KIA", None, 12),
        ("model", "KIA", "RIO", 12),
    ]
    assert fits[0][4:] == pytest.approx((900_000, 0.9, 0.97), rel=1e-5)


def test_sigma_clipping_keeps_price_at_exactly_three_stddevs(spark):
    prices = {
        "edge": [900] * 9 + [5000],
        "beyond": [900] * 10 + [5000],
        "flat": [777] * 3,
    }
    ads = [
        ad(1, manufacturer=make, price=price)
        for make in prices
        for price in prices[make]
    ]
    assert collect_sorted(clipped_price_bounds(make_datasets(spark, ads).graded)) == [
        ("BEYOND", 11, 10, 900, 900, 1),
        ("EDGE", 10, 10, 900, 5000, 0),
        ("FLAT", 3, 3, 777, 777, 0),
    ]


def test_radius_search_matches_across_pole_and_antimeridian(spark):
    locations = ("POLE", 89.95, 170), ("WEST", 0, -179.95), ("FAR", 0, -179.9)
    searches = [
        {"search_id": 1, "latitude": 89.95, "longitude": -10, "radius_km": 12},
        {"search_id": 2, "latitude": 0, "longitude": 179.95, "radius_km": 12},
    ]
    result_df = search.nearby_inventory(
        listings(spark, "vin latitude longitude", *locations),
        make_df(spark, schemas.SEARCHES, searches),
    )
    assert collect_sorted(result_df, "search_id", "vin") == [(1, "POLE"), (2, "WEST")]


def test_deduplicates_vin_candidates_across_match_keys(spark):
    a, b, c = (letter + "1" * 16 for letter in "ABC")
    with_vin = [
        (10, a),
        (10, b),
        (20, a),
        (30, c),
        (40, c),
        (50, "0" * 17),
        (50, "SHORT"),
    ]
    missing_vin = [
        (1, 20),
        (2, 10),
        (2, 20),
        (2, 30),
        (2, 40),
        (3, 30),
        (3, 40),
        (4, 50),
    ]
    ads = [ad(9, odometer=miles, vin=vin) for miles, vin in with_vin]
    ads += [ad(id, odometer=miles, vin=" ") for id, miles in missing_vin]
    result_df = suggestions.find_missing_vin_candidates(
        make_datasets(spark, ads).graded
    )
    assert collect_sorted(result_df) == [(1, 1, a), (2, 3, None), (3, 1, c)]


def test_corrects_swapped_coordinates_and_imputes_missing_from_market_centre(spark):
    locations = ("A", 40, -105), ("B", 41, -104), ("SWAPPED", -105, 39), ("ZERO", 0, 0)
    df = listings(
        spark, "vin latitude longitude", *locations, state="CO", region="North"
    )
    result_df = suggestions.suggest_coordinates(df)
    assert collect_sorted(
        result_df, "vin", "basis", "suggested_latitude", "suggested_longitude"
    ) == [
        ("SWAPPED", "swapped", 39, -105),
        ("ZERO", "market_centre", 40.5, -104.5),
    ]


def test_clusters_link_by_vin_correction_and_photo_excluding_stock_photos(spark):
    linked_ads = [
        ad(1, vin="a"),
        ad(2, vin=" A", image_url="p"),
        ad(3, vin=None, image_url="p"),
        ad(4),
    ]
    stock_photo_ads = [
        ad(id, year=2000 + id, image_url="stock") for id in range(10, 16)
    ]
    reviews = [
        make_review(3, "updated", vin="V4"),
        make_review(10, "approved", vin="A"),
    ]
    clusters = vehicle_identity_clusters(
        make_df(spark, schemas.RAW_LISTINGS, linked_ads + stock_photo_ads),
        make_df(spark, schemas.REVIEWS, reviews),
    )
    singletons = [(id, id, 1) for id in range(10, 16)]
    assert collect_sorted(clusters) == [(id, 1, 4) for id in range(1, 5)] + singletons


def test_in_task_and_multi_pass_clipping_produce_same_bounds(spark, strained):
    """A clipped price must stay excluded in later iterations on both code paths."""
    rng = Random(0)
    prices = (int(rng.lognormvariate(9, rng.choice([0.2, 1]))) for _ in range(1200))
    ads = [
        ad(n, manufacturer=f"make {n % 4}", price=price)
        for n, price in enumerate(prices)
    ]
    in_task_bounds, multi_pass_bounds = (
        collect_sorted(
            clipped_price_bounds(
                make_datasets(session, ads).grade_price, deviations=1.5
            )
        )
        for session in (spark, strained)
    )
    assert multi_pass_bounds == in_task_bounds


def test_vin_candidates_avoid_join_explosion_on_two_hot_keys(spark):
    # A direct join would produce 1.8 billion rows. A third of the VINs have both match keys.
    listings = spark.range(60_000).selectExpr(
        "id", "NULL AS vin", "explode(array(1, 2)) AS mileage"
    )
    candidates = spark.range(45_000).selectExpr(
        "id", "lpad(id, 17, 'V')", "explode(array(1, 2)) AS m"
    )
    graded_df = listings.union(candidates.filter("id % 3 != m")).selectExpr(
        *(
            "id AS listing_id",
            "vin",
            "mileage",
            "'Ford' AS make",
            "'Ka' AS model",
            "2015 AS year",
        ),
        *(f"'accepted' AS {field}_quality_status" for field in ("model", "mileage")),
    )
    result_df = (
        suggestions.find_missing_vin_candidates(graded_df)
        .groupBy("candidates", "suggested_vin")
        .count()
    )
    assert collect_sorted(result_df) == [(45_000, None, 60_000)]
