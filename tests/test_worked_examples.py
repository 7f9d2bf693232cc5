"""Test queries on small edge-case datasets against manually calculated results.

All listings, VINs, review decisions and malformed records here are synthetic.
"""

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from forecourt.queries import catalog
from forecourt.sources.csv_load import HEADER
from tests.builders import MAKES, ad, bag, make_review, write_data_folder

# The default posting_date for `ad`, a Sunday. The default loaded_at is one day later.
BASE_TIME = datetime(2024, 9, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
EXAMPLES = {}


def example(
    query: str, columns: str, expected: list[tuple], predicate: str = "true", **tables
) -> None:
    EXAMPLES[query] = (
        columns.split(),
        expected,
        predicate,
        {"manufacturers": MAKES} | tables,
    )


def time_after(**offset) -> datetime:
    return BASE_TIME + timedelta(**offset)


def make_scenario(scenario_id, budget, term=10) -> dict:
    loan_terms = {"down_payment": 1000, "annual_rate": 0.0, "term_months": term}
    return {"scenario_id": scenario_id, "monthly_budget": budget, **loan_terms}


# With 1,000 down and no interest, 900 a month for ten months covers a price of exactly 10,000.
SCENARIOS = [
    make_scenario(1, 900.0),
    make_scenario(2, None),
    make_scenario(3, 900.0, term=0),
]

example(
    "search_inventory",
    "search_id listing_id",
    [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 3), (4, 1), (4, 2)],
    raw_listings=[
        ad(1),
        ad(2, price=10_001, state=None),
        ad(3, model="focus st", odometer=50_001),
    ],
    saved_searches=[
        {"search_id": 1},
        {"search_id": 2, "make": " FORD ", "model": "focus", "state": "Co"},
        {"search_id": 3, "min_price": 10_000, "max_price": 10_000},
        {"search_id": 4, "max_mileage": 50_000},
        {"search_id": 5, "min_price": 10_001, "max_price": 10_000},
    ],
)
example(
    "shopper_shortlist",
    "search_id place vin monthly_payment",
    [
        (1, place, f"V{n}", None)
        for place, n in enumerate([4, 3, 2, *range(10, 17)], start=1)
    ]
    + [(2, 1, "V3", 900.0), (2, 2, "V2", 800.0), (2, 3, "V1", 900.0)],
    raw_listings=[
        *(
            ad(1, year=None),
            ad(2, price=9000),
            ad(3, odometer=1),
            ad(4, year=2016, price=10_001),
        ),
        *(ad(n, price=20_000) for n in range(10, 20)),
    ],
    saved_searches=[
        {"search_id": n, "scenario_id": s} for n, s in enumerate([None, 1, 3, 9], 1)
    ],
    financing_scenarios=SCENARIOS,
)
example(
    "affordable_inventory",
    "scenario_id vin monthly_payment",
    [(1, "V1", 900.0), (1, "V3", 0.0)],
    raw_listings=[ad(1), ad(2, price=10_001), ad(3, price=999)],
    financing_scenarios=[*SCENARIOS, make_scenario(4, float("nan"))],
)
example(
    "affordability_by_market",
    "scenario_id state vehicles affordable affordable_share highest_price median_mileage",
    [(1, "CO", 4, 2, 0.5, 10_000, 25_000.5), (1, None, 1, 0, 0.0, None, None)]
    + [(2, "CO", 4, 0, 0.0, None, None), (2, None, 1, 0, 0.0, None, None)],
    raw_listings=[
        *(
            ad(1),
            ad(2, price=500, odometer=1),
            ad(3, price=10_001),
            ad(4, price=10_001),
        ),
        ad(5, price=10_001, state=None),
    ],
    financing_scenarios=SCENARIOS,
)
example(
    "inventory_facets",
    "facet facet_value vehicles min_price max_price",
    [("fuel_type", "GAS", 2, 500, 10_000), ("fuel_type", None, 2, 600, 700)]
    + [("year", "2015", 3, 500, 10_000), ("year", None, 1, 700, 700)],
    "facet IN ('fuel_type', 'year')",
    raw_listings=[
        *(ad(1), ad(2, fuel=" GAS ", price=500)),
        *(ad(3, fuel=" ", price=600), ad(4, fuel=None, year=None, price=700)),
    ],
)
example(
    "inventory_map_cells",
    "cells_per_degree cell_y cell_x vehicles avg_price top_make",
    [(1, 0, -1, 2, 10_000.5, "BMW"), (4, 0, -1, 1, 10_000.0, "FORD")]
    + [(4, 1, -1, 1, 10_001.0, "BMW")]
    + [(16, 3, -1, 1, 10_000.0, "FORD"), (16, 4, -4, 1, 10_001.0, "BMW")],
    raw_listings=[
        *(ad(1, lat=0.24, long=-0.01), ad(3, lat=90.01), ad(4, long=None)),
        ad(2, lat=0.25, long=-0.25, manufacturer=" bmw", price=10_001),
    ],
)
example(
    "inventory_price_rollup",
    "grain make model year vehicles min_price max_price avg_price median_price",
    [
        ("year", "FORD", "FOCUS", 2015, 1, 1000, 1000, 1000.0, 1000.0),
        ("year", "FORD", "FOCUS", None, 1, 2001, 2001, 2001.0, 2001.0),
        ("year", "FORD", "KA", 2015, 1, 5999, 5999, 5999.0, 5999.0),
        ("model", "FORD", "FOCUS", None, 2, 1000, 2001, 1500.5, 1500.5),
        ("model", "FORD", "KA", None, 1, 5999, 5999, 5999.0, 5999.0),
        ("make", "FORD", None, None, 3, 1000, 5999, 3000.0, 2001.0),
        ("all", None, None, None, 3, 1000, 5999, 3000.0, 2001.0),
    ],
    raw_listings=[
        *(ad(1, price=1000), ad(2, price=2001, model="focus ", year=None)),
        ad(3, price=5999, model="ka"),
    ],
)

# History for one VIN: an undated listing, two tied on posting_date (one duplicated), a newer one.
HISTORY = [
    *(
        ad(9, vin="a", posting_date=None),
        ad(1, vin="a"),
        ad(2, vin="a"),
        ad(2, vin="a"),
    ),
    ad(0, vin="a", price=900, posting_date=BASE_TIME + ONE_MICROSECOND),
]
example(
    "inventory_with_history",
    "listing_rank listing_id current_listing_id current_price",
    [(1, 0, 0, 900), (2, 2, 0, 900), (3, 2, 0, 900), (4, 1, 0, 900), (5, 9, 0, 900)],
    raw_listings=HISTORY,
)
example(
    "inventory_validity_periods",
    "valid_from valid_to listing_id is_current",
    [
        (BASE_TIME, BASE_TIME + ONE_MICROSECOND, 2, False),
        (BASE_TIME + ONE_MICROSECOND, None, 0, True),
    ],
    raw_listings=HISTORY,
)
example(
    "inventory_as_known_on",
    "listing_id",
    [(1,), (3,)],
    raw_listings=[
        *(
            ad(1, loaded_at=time_after(days=30) - ONE_MICROSECOND),
            ad(2, vin="v1", loaded_at=time_after(days=30)),
        ),
        *(ad(n, price=1) for n in (3, 4, 5)),
    ],
    listing_reviews=[
        make_review(n, "approved", reviewed_at)
        for n, reviewed_at in [(3, BASE_TIME), (4, time_after(days=30)), (5, None)]
    ],
)
example(
    "syndicated_listings",
    "listing_id copies",
    [(1, 1), (2, 1), (3, 3), (4, 1)],
    raw_listings=[
        *(
            ad(1, vin="a"),
            ad(1, vin="a"),
            ad(2, vin="a"),
            ad(5, vin="a", region=None),
            ad(6),
        ),
        ad(3, vin="a", region="boulder", posting_date=time_after(hours=24)),
        ad(
            4,
            vin="a",
            region="pueblo",
            posting_date=time_after(hours=24) + ONE_MICROSECOND,
        ),
    ],
)
example(
    "vin_attribute_conflicts",
    "vin listing_count makes years top_make top_make_rows",
    [("A", 2, 2, 1, "BMW", 1), ("C", 2, 0, 2, None, 0)],
    raw_listings=[
        *(ad(1, vin="a"), ad(2, vin="a", manufacturer="bmw")),
        *(ad(3, vin="b"), ad(4, vin="b", manufacturer=" FORD", year=None)),
        *(ad(5, vin="c", manufacturer=""), ad(6, vin="c", manufacturer=" ", year=2016)),
    ],
)
example(
    "peer_price_outliers",
    "listing_price peers median_price direction",
    [(999, 5, 4000.0, "low"), (16_001, 5, 4000.0, "high")],
    raw_listings=[
        *(
            ad(n, price=p, year=2015 + n)
            for n, p in enumerate([999, 1000, 4000, 16_000, 16_001])
        ),
        *(
            ad(10 + n, price=p, year=2020)
            for n, p in enumerate([500, 500, 500, 900_000])
        ),
    ],
)
example(
    "blocked_releases",
    "listing_id approval_status failed_fields",
    [(1, "updated", "model,price"), (2, "approved", "vin,make,price,mileage")],
    raw_listings=[
        *(ad(1, price=1, model="n/a"), ad(3, odometer=999_999)),
        ad(2, vin=" ", manufacturer=None, price=0, odometer=-1),
    ],
    listing_reviews=[
        *(
            make_review(1, "approved"),
            make_review(1, "updated"),
            make_review(3, "updated"),
        ),
        make_review(2, "approved", vin="X"),
    ],
)
example(
    "conflicting_reviews",
    "listing_id approved updated rejected correction_sets last_reviewed_at",
    [(1, 1, 0, 1, 0, BASE_TIME), (2, 0, 2, 0, 2, None)],
    listing_reviews=[
        *(
            make_review(1, "approved", BASE_TIME),
            make_review(1, "approved", BASE_TIME),
            make_review(1, "rejected"),
        ),
        *(make_review(2, "updated"), make_review(2, "updated", vin="")),
        *(make_review(3, "updated"), make_review(3, "updated", title_status="lien")),
        *(
            make_review(4, "approved"),
            make_review(4, "Rejected"),
            make_review(1, "pending", time_after(days=1)),
        ),
    ],
)
example(
    "correction_log",
    "field_name old_value new_value applied",
    [
        ("vin", None, "x", True),
        ("make", "Ford", "ford", True),
        ("mileage", "50000", "-1", True),
    ]
    + [("title_status", "Clean", "Lien", False)],
    raw_listings=[ad(1, vin=None), ad(2)],
    listing_reviews=[
        make_review(
            1, "updated", vin="x", make="ford", model="Focus", listing_price=10_000
        ),
        make_review(1, "updated", mileage=-1, title_status="Lien"),
        *(make_review(1, "approved", vin="y"), make_review(2, "updated", vin="z")),
    ],
)
example(
    "excluded_title_leaks",
    "vin bad_ads bad_reviews",
    [("V1", 2, 0), ("V3", 1, 0), ("V4", 0, 1)],
    raw_listings=[
        *(ad(1), *[ad(2, vin=" V1", title_status="PARTS only")] * 2),
        *(ad(3, title_status="salvage "), ad(4), ad(None)),
    ],
    listing_reviews=[make_review(n, None, title_status=" Missing") for n in (4, None)],
)
example(
    "held_back_vehicles",
    "vin effect shown_listing_id held_listings newest_held_posted",
    [
        ("V1", "stale", 1, 1, BASE_TIME + ONE_MICROSECOND),
        ("V4", "absent", None, 1, BASE_TIME),
    ],
    raw_listings=[
        *(ad(1), ad(2, vin="v1", price=0)),
        *[ad(3, vin="v1", price=0, posting_date=BASE_TIME + ONE_MICROSECOND)] * 2,
        *(
            ad(4, price=0),
            ad(5, price=1),
            ad(6, vin=" "),
            ad(7, price=0, posting_date=None),
        ),
    ],
    listing_reviews=[make_review(4, "rejected"), make_review(5, "approved")],
)
example(
    "ineffective_reviews",
    "listing_id reason",
    [
        (None, "no_listing_id"),
        (9, "unknown_listing"),
        (1, "excluded_title"),
        (2, "not_flagged"),
    ]
    + [(3, "unknown_status")],
    raw_listings=[ad(1, title_status=None), ad(2), ad(3, price=0)],
    listing_reviews=[
        make_review(3, None),
        *(make_review(n, "Approved") for n in (None, 9, 1, 2, 3)),
    ],
)
example(
    "issue_combinations",
    "has_vin_issue has_price_issue queue_rows listings pending approved rejected other_status",
    [(0, 1, 4, 1, 1, 1, 1, 1), (1, 1, 1, 1, 1, 0, 0, 0)],
    raw_listings=[
        ad(1, price=499),
        ad(None, price=499),
        ad(2, price=0, vin=""),
        ad(3, price=500),
    ],
    listing_reviews=[
        make_review(1, status) for status in ("approved", "rejected", "approved ")
    ],
)
example(
    "listing_disposition",
    "listing_id disposition raw_rows fact_rows",
    [(1, "in_history", 2, 2), (2, "in_inventory", 2, 1), (3, "rejected", 1, 0)]
    + [(4, "blocked", 1, 0)]
    + [(5, "pending", 1, 0), (6, "unknown_status", 1, 0), (7, "excluded_title", 1, 0)],
    raw_listings=[
        *(
            ad(1),
            ad(1),
            ad(2, vin="v1"),
            ad(2, price=0),
            ad(7, title_status="salvage"),
            ad(None),
        ),
        *(ad(n, price=0) for n in (3, 4, 5, 6)),
    ],
    listing_reviews=[
        *(make_review(3, "rejected"), make_review(3, "approved")),
        *(
            make_review(4, "approved"),
            make_review(4, "pending"),
            make_review(6, "maybe"),
        ),
    ],
)
example(
    "review_backlog_aging",
    "age_band waiting oldest_posted",
    [
        ("0_to_7", 1, time_after(days=-7)),
        ("8_to_30", 2, time_after(days=-30)),
        ("undated", 1, None),
    ]
    + [
        ("31_to_90", 2, time_after(days=-90)),
        ("over_90", 1, time_after(days=-90) - ONE_MICROSECOND),
    ],
    raw_listings=[
        *(
            ad(1, price=0, posting_date=time_after(hours=23)),
            *[ad(2, price=0, posting_date=None)] * 2,
        ),
        *(ad(n, price=0, posting_date=time_after(days=-n)) for n in (7, 30, 90)),
        *(
            ad(n + 1, price=0, posting_date=time_after(days=-n) - ONE_MICROSECOND)
            for n in (7, 30, 90)
        ),
    ],
    listing_reviews=[
        make_review(1, "rejected"),
        make_review(1, "pending"),
        make_review(7, "Approved"),
    ],
)
example(
    "review_turnaround",
    "week_start approval_status decisions backdated median_hours p90_hours",
    [(date(2024, 8, 26), "approved", 3, 1, 5.0, 9.0)]
    + [(date(2024, 9, 2), "approved", 1, 0, 24.0, 24.0)]
    + [(date(2024, 8, 26), "rejected", 1, 1, None, None)],
    raw_listings=[ad(1, price=0)],
    listing_reviews=[
        *(make_review(1, "approved", time_after(hours=n)) for n in (-1, 0, 10, 10, 24)),
        *(
            make_review(1, "rejected", BASE_TIME - ONE_MICROSECOND),
            make_review(1, "updated"),
            make_review(1, "pending", BASE_TIME),
        ),
    ],
)
IDS_BY_VIN_HASH = sorted(
    range(30), key=lambda n: hashlib.sha256(f"V{n}".encode()).hexdigest()
)
example(
    "spot_check_sample",
    "listing_id stratum_size weight",
    [(99, 1, 1.0), *((n, 30, 1.5) for n in IDS_BY_VIN_HASH[:20])],
    raw_listings=[ad(99, state=None), *map(ad, range(30))],
)
example(
    "profile_tails",
    "column_name row_count null_count min_value max_value p50 p90 p99 p999",
    [("listing_price", 3, 1, -1000, 1000, 0.0, 800.0, 980.0, 998.0)]
    + [("mileage", 3, 3, *[None] * 6)],
    raw_listings=[ad(1, price=price, odometer=None) for price in (-1000, 1000, None)],
)
example(
    "profile_raw_columns",
    "column_name row_count null_count distinct_count blank_count max_length",
    [("vin", 6, 1, 5, 2, 3), ("id", 6, 0, 1, None, None), ("drive", 6, 6, 0, 0, None)],
    "column_name IN ('vin', 'id', 'drive')",
    raw_listings=[ad(1, vin=vin) for vin in (None, "", "  ", "\t", "é🚗a", "é🚗A")],
)
example(
    "quality_rollup",
    "grain state region listings vin_issues price_issues flagged flagged_share",
    [
        ("region", "CO", "Denver", 1, 1, 1, 1, 1.0),
        ("region", "CO", None, 1, 0, 0, 0, 0.0),
    ]
    + [
        ("region", None, "Denver", 2, 0, 0, 0, 0.0),
        ("state", None, None, 2, 0, 0, 0, 0.0),
    ]
    + [("state", "CO", None, 2, 1, 1, 1, 0.5), ("all", None, None, 4, 1, 1, 1, 0.25)],
    raw_listings=[
        ad(1, vin=None, price=1),
        ad(2, region=None),
        *[ad(3, state=None)] * 2,
    ],
)
example(
    "threshold_sensitivity",
    "rule_name threshold flagged_rows vehicles_lost",
    [("price_low", 100, 1, 0), ("price_low", 500, 2, 0), ("price_low", 1000, 3, 1)]
    + [
        ("price_high", 100_000, 1, 1),
        ("price_high", 250_000, 0, 0),
        ("price_high", 10**6, 0, 0),
    ]
    + [("mileage_high", 300_000, 2, 1), ("mileage_high", 500_000, 1, 1)]
    + [("mileage_high", 999_999, 1, 1), ("mileage_high", 10**6, 0, 0)],
    raw_listings=[
        *(
            ad(1, price=100, odometer=300_000),
            ad(2, vin="v1", price=500, odometer=None),
        ),
        *(ad(3, price=250_000, odometer=999_999), ad(4, vin=" ", price=99)),
    ],
)
CSV_LINES = [("a", 0, HEADER), ("b", 0, HEADER.upper()), ("b", 1, "1.0" + "," * 19)]
CSV_LINES += [("b", 2, "1.5" + "," * 19), ("b", 3, "1" + "," * 20), ("b", 4, "")]
example(
    "csv_load_report",
    "file_name header_ok records loaded rejected with_unreadable_value",
    [("a", True, 0, 0, 0, 0), ("b", False, 4, 2, 2, 1)],
    listing_csv_records=[
        {"record_id": n, "file_name": name, "record_no": record_no, "csv_text": text}
        for n, (name, record_no, text) in enumerate(CSV_LINES)
    ],
)
example(
    "misspelled_make_suggestions",
    "model suggested_make distance listings",
    [
        ("Fort Ka", "Ford", 1, 2),
        ("Lnad  Rover", "Land Rover", 2, 1),
        ("Mazda", "Mazda", 0, 1),
    ],
    raw_listings=[
        ad(1, manufacturer=None, model=model)
        for model in (
            "fort ka",
            "fort ka",
            "frod ka",
            "lnad  rover",
            "landrover",
            "mazda",
        )
    ],
)
example(
    "unresolved_make_prefixes",
    "place first_word unresolved_rows supplied_rows",
    [(1, "KIA", 2, 1), (2, "AUDI", 1, 0), (3, "SAAB", 1, 0)],
    raw_listings=[ad(1, manufacturer=" kia")]
    + [
        ad(2, manufacturer=None, model=model)
        for model in (
            " kia rio",
            "kia soul",
            "saab 9",
            "audi a4",
            "kia ",
            "ford ka",
            "$9 down",
        )
    ],
)
example(
    "stream_daily_quality",
    "posting_day state listings missing_vin bad_price bad_mileage late_rows",
    [(BASE_TIME.date(), "CO", 2, 1, 1, 1, 1), (None, None, 1, 0, 0, 0, 0)],
    raw_listings=[
        ad(1, price=10**6, odometer=999_998, loaded_at=time_after(hours=48)),
        ad(
            2,
            vin=" ",
            price=499,
            odometer=999_999,
            state="CO",
            loaded_at=time_after(hours=48) + ONE_MICROSECOND,
        ),
        ad(3, posting_date=None, state=None, title_status="salvage"),
    ],
)
example(
    "stream_dedupe_listings",
    "id description",
    [(1, None), (1, ""), (None, None)],
    raw_listings=[
        ad(1),
        ad(1, loaded_at=time_after(days=900)),
        ad(1, description=""),
        *[ad(None)] * 2,
    ],
)
example(
    "stream_review_deadlines",
    "listing_id decided_at overdue",
    [(1, time_after(days=1), False), (2, time_after(days=8), False), (3, None, True)],
    raw_listings=[
        *(ad(1, price=0), ad(1, price=1), ad(2, odometer=None), ad(3, price=0)),
        *(ad(4, vin=None), ad(5, price=0, title_status="salvage")),
    ],
    listing_reviews=[
        *(make_review(1, "approved", time_after(days=n)) for n in (2, 1)),
        *(
            make_review(2, "rejected", time_after(days=8)),
            make_review(3, "pending", time_after(days=2)),
        ),
        *(
            make_review(3, "updated", reviewed_at)
            for reviewed_at in (
                time_after(days=1) - ONE_MICROSECOND,
                time_after(days=8) + ONE_MICROSECOND,
            )
        ),
    ],
)
example(
    "stream_route_listings",
    "listing_id destination",
    [(1, "accepted"), (1, "accepted"), (2, "audit"), (3, "accepted"), (3, "audit")],
    raw_listings=[
        ad(1),
        ad(1),
        ad(2, price=499),
        ad(3, manufacturer=" "),
        ad(4, title_status=None),
    ],
)
example(
    "deliver_csv_to_inventory",
    "vin listing_id change_type",
    [
        ("V1", 1, "changed"),
        ("V3", 3, "removed"),
        ("NEW", 3, "added"),
        ("V4", 4, "unchanged"),
    ],
    raw_listings=[ad(1), ad(2, vin="v1"), ad(3), ad(4)],
    listing_reviews=[make_review(3, "approved")],
    listing_csv_records=[
        {"record_id": n, "file_name": "a", "record_no": n, "csv_text": text}
        for n, text in enumerate(
            [HEADER, "2" + "," * 19, "3,9,new,kia,rio,,0,,,,,,clean,,,,,,,", "4"]
        )
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_query(query, data_dir):
        columns, _, predicate, _ = EXAMPLES[query]
        rows = bag(
            catalog()[query](spark, data_dir).filter(predicate), *columns
        ).elements()
        return Counter(
            tuple(round(v, 6) if type(v) is float else v for v in row) for row in rows
        )

    items = request.session.items
    selected = [
        item.callspec.params["query"] for item in items if item.module is request.module
    ]
    data_dirs = {
        q: write_data_folder(tmp_path_factory.mktemp(q), **EXAMPLES[q][3])
        for q in selected
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            query: pool.submit(run_query, query, data_dir)
            for query, data_dir in data_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == Counter(EXAMPLES[query][1])
