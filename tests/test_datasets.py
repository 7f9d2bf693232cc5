"""Test listing routing across datasets against hand-computed expected results."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt import DEFAULT_RULES, STRICT_RULES, Datasets
from tests.builders import MAKES, ad, bag, make_datasets, make_review, collect_sorted

SEPTEMBER, OCTOBER, NOVEMBER = (datetime(2024, month, 1) for month in (9, 10, 11))


def test_staging_drops_excluded_and_null_titles_but_keeps_padded_titles(spark):
    titles = [
        "missing",
        "parts only",
        "SALVAGE",
        None,
        "clean",
        "",
        "salvage ",
        "parts-only",
    ]
    staged_df = make_datasets(
        spark, [ad(1, title_status=title) for title in titles]
    ).stage_listings
    assert collect_sorted(staged_df, "title_status") == [
        ("",),
        ("Clean",),
        ("Parts-Only",),
        ("Salvage ",),
    ]


REPAIR_CASES = {
    (None, "land rover  discovery 3.0T "): [
        ("Land Rover", "Discovery 3.0t", "accepted")
    ],
    (None, "bmw x5"): [("BMW", "X5", "accepted")],
    ("bmw", "bmw x5"): [("Bmw", "Bmw X5", "accepted")],
    ("mercedes-benz", "c-class"): [("Mercedes-Benz", "C-Class", "accepted")],
    (None, "mazda cx-5"): [("Mazda", "Cx-5", "accepted")] * 2,
    (None, "freightliner cascadia"): [(None, "Freightliner Cascadia", "accepted")],
    (None, "freightliner  cascadia"): [("Freightliner ", "Cascadia", "accepted")],
    (None, "ford"): [(None, "Ford", "accepted")],
    (None, "ford "): [("Ford", "", "missing")],
    (None, "FORD n/a"): [("Ford", "N/A", "invalid")],
    (None, "frod focus"): [(None, "Frod Focus", "accepted")],
    (None, None): [(None, None, "missing")],
    (" ", "ford focus"): [(" ", "Ford Focus", "accepted")],
}


def test_recovers_null_makes_without_fuzzy_matching(spark):
    ads = [
        ad(id, manufacturer=make, model=model)
        for id, (make, model) in enumerate(REPAIR_CASES)
    ]
    repaired_df = make_datasets(spark, ads).repair_make_model
    expected = [
        (id, *row) for id, rows in enumerate(REPAIR_CASES.values()) for row in rows
    ]
    assert (
        collect_sorted(
            repaired_df, "listing_id", "make", "model", "model_quality_status"
        )
        == expected
    )


FIXED_PRICE = {"listing_price": 22_000}
BAD_TITLE = {"title_status": "Salvage"}

# Each case holds the listing overrides, its reviews, the expected row counts (audit queue,
# quarantine, resolved listings) and the expected record_resolution values in listing_fact.
ROUTING_CASES = [
    ({}, [], (0, 0, 0), ["automated"]),
    ({}, [("rejected", {})], (0, 0, 0), ["automated"]),
    ({"price": 0, "manufacturer": None}, [], (1, 0, 0), []),
    ({"price": 0}, [(None, {})], (1, 0, 0), []),
    ({"price": 0}, [("rejected", {})], (1, 1, 0), []),
    ({"price": 0}, [("updated", FIXED_PRICE)], (1, 0, 1), ["updated"]),
    ({"price": 0}, [("updated", FIXED_PRICE | BAD_TITLE)], (1, 0, 1), ["updated"]),
    ({"price": 0}, [("approved", FIXED_PRICE)], (1, 0, 1), []),
    ({"price": 1_000_001}, [("approved", {})], (1, 0, 1), ["approved"]),
    ({"price": 100}, [("Approved", {})], (1, 0, 0), []),
    ({"price": 100}, [("approved", {}), ("rejected", {})], (2, 1, 1), ["approved"]),
    ({"price": 100, "vin": None}, [("updated", {"vin": "X1"})], (1, 0, 1), []),
    ({"vin": None}, [("approved", {})], (1, 0, 1), []),
    ({"vin": None}, [("updated", {"vin": "x1"})], (1, 0, 1), ["updated"]),
    ({"odometer": None}, [("approved", {})], (1, 0, 1), []),
    ({"odometer": 999_999}, [("updated", {})], (1, 0, 1), ["updated"]),
    ({"odometer": 1_000_000}, [("updated", {})], (1, 0, 1), []),
    ({"model": "n/a"}, [], (1, 0, 0), []),
    ({"model": "n/a"}, [("approved", {})], (1, 0, 1), ["approved"]),
    ({"model": None}, [("approved", {})], (1, 0, 1), []),
    ({"manufacturer": " "}, [("approved", {})], (1, 0, 1), ["approved", "automated"]),
    ({"manufacturer": " "}, [("rejected", {})], (1, 1, 0), ["automated"]),
]


@pytest.fixture(scope="module")
def routed(spark):
    ads = [ad(id, **case[0]) for id, case in enumerate(ROUTING_CASES)]
    reviews = [
        make_review(id, status, **corrections)
        for id, case in enumerate(ROUTING_CASES)
        for status, corrections in case[1]
    ]
    datasets = make_datasets(spark, ads, reviews)
    review_dfs = (
        datasets.audit_queue,
        datasets.quarantine_rejected,
        datasets.resolve_reviews,
    )
    fact_rows = collect_sorted(datasets.listing_fact, "listing_id", "record_resolution")
    return [bag(df, "listing_id") for df in review_dfs], fact_rows


@pytest.mark.parametrize(
    "id", range(len(ROUTING_CASES)), ids=[str(case[:2]) for case in ROUTING_CASES]
)
def test_routes_listing_to_expected_datasets(routed, id):
    counts_by_dataset, fact_rows = routed
    assert tuple(counts[(id,)] for counts in counts_by_dataset) == ROUTING_CASES[id][2]
    assert [
        resolution for listing_id, resolution in fact_rows if listing_id == id
    ] == ROUTING_CASES[id][3]


def test_invalid_listing_supersedes_older_listing_only_after_correction(spark):
    prices = {SEPTEMBER: 25_000, OCTOBER: 24_000, NOVEMBER: 0}
    ads = [
        ad(day.month, vin="a", posting_date=day, price=price)
        for day, price in prices.items()
    ]
    assert collect_sorted(make_datasets(spark, ads).vehicles("listing_price")) == [
        ("A", 24_000)
    ]
    corrected = make_datasets(spark, ads, [make_review(11, "updated", **FIXED_PRICE)])
    assert collect_sorted(corrected.vehicles("listing_price")) == [("A", 22_000)]


def test_deduplication_breaks_ties_by_highest_id_and_sorts_null_dates_last(spark):
    ads = [
        *(ad(id, vin="tied") for id in (2, None, 1)),
        ad(3, vin="dated"),
        ad(4, vin="dated", posting_date=None),
        ad(5, vin="undated", posting_date=None),
    ]
    inventory_df = make_datasets(spark, ads).consumer_inventory
    assert collect_sorted(inventory_df, "vin", "listing_id") == [
        ("DATED", 3),
        ("TIED", 2),
        ("UNDATED", 5),
    ]
    nulls_first_rules = replace(DEFAULT_RULES, null_dates_first=True)
    assert ("DATED", 4) in bag(
        make_datasets(spark, ads, rules=nulls_first_rules).vehicles("listing_id")
    )


FAULTY_ADS = [
    ad(1, vin="old", loaded_at=SEPTEMBER),
    ad(1, vin="new", loaded_at=OCTOBER),
    ad(2, title_status=None),
    ad(3, manufacturer=None, model="mazda cx-5"),
    ad(4, manufacturer=None, model="freightliner cascadia"),
    ad(5, manufacturer=None, model="land rover discovery"),
    ad(6, manufacturer=" ", model="bmw x5"),
    ad(7, vin=" v7 "),
    ad(8, vin=None),
    ad(9, price=100),
]
FAULTY_AD_REVIEWS = [
    make_review(8, "updated", vin="v8"),
    make_review(9, "approved", SEPTEMBER),
    make_review(9, "rejected", OCTOBER),
]
# Maps each repair rule to the (removed, added) listing_fact rows expected when it is enabled.
EXPECTED_RULE_EFFECTS = {
    "latest_load_only": ([(1, "OLD", "Ford")], []),
    "keep_null_titles": ([], [(2, "V2", "Ford")]),
    "clean_lookup": (
        [(3, "V3", "Mazda"), (5, "V5", "Land")],
        [(4, "V4", "Freightliner")],
    ),
    "blank_make_is_null": ([(6, "V6", " ")], [(6, "V6", "BMW")]),
    "normalize_vins": (
        [(7, " V7 ", "Ford"), (8, "v8", "Ford")],
        [(7, "V7", "Ford"), (8, "V8", "Ford")],
    ),
    "latest_review_only": ([(9, "V9", "Ford")], []),
}


def collect_faulty_history(spark, rules) -> Counter:
    makes = [*MAKES, {"manufacturer": "Land"}]
    fact_df = make_datasets(
        spark, FAULTY_ADS, FAULTY_AD_REVIEWS, makes, rules
    ).listing_fact
    return bag(fact_df, "listing_id", "vin", "make")


@pytest.fixture(scope="module")
def unrepaired(spark):
    return collect_faulty_history(spark, DEFAULT_RULES)


@pytest.mark.parametrize("repair", EXPECTED_RULE_EFFECTS)
def test_each_repair_rule_changes_only_expected_rows(spark, unrepaired, repair):
    repaired = collect_faulty_history(spark, replace(DEFAULT_RULES, **{repair: True}))
    assert (unrepaired - repaired, repaired - unrepaired) == tuple(
        map(Counter, EXPECTED_RULE_EFFECTS[repair])
    )


def test_strict_rules_route_each_listing_exactly_once(spark, awkward_dir):
    datasets = Datasets.read(spark, awkward_dir, STRICT_RULES)
    fact_rows = bag(datasets.listing_fact)
    accepted_ids = Counter(row[:1] for row in fact_rows.elements())
    automated_ids = Counter(row[:1] for row in fact_rows if row[-1] == "automated")
    assert set(accepted_ids.values()) == {1}
    assert automated_ids + bag(datasets.audit_queue, "listing_id") == bag(
        datasets.stage_listings, "listing_id"
    )
    assert not accepted_ids & bag(datasets.quarantine_rejected, "listing_id")
    assert bag(datasets.consumer_inventory) <= fact_rows


LISTING_STRATEGY = st.tuples(
    st.sampled_from("ABC"),
    st.sampled_from([None, SEPTEMBER, OCTOBER]),
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([None, 0, 499, 500, 9000, 1_000_001]),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(LISTING_STRATEGY, min_size=10, max_size=40))
def test_inventory_keeps_latest_valid_listing_per_vin(spark, listings):
    ads = [
        ad(id, vin=vin, posting_date=day, price=price)
        for vin, day, id, price in listings
    ]
    valid_rows = [row for row in listings if row[3] in (500, 9000)]
    valid_rows.sort(key=lambda row: [(value is not None, value) for value in row])
    inventory_df = make_datasets(spark, ads).vehicles(
        "posting_date", "listing_id", "listing_price"
    )
    assert collect_sorted(inventory_df) == list(
        {row[0]: row for row in valid_rows}.values()
    )
