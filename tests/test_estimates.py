"""Test sketch error bounds and compare the price index with a direct least-squares fit."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pytest

from forecourt import schemas
from forecourt.operators import sketches
from forecourt.operators.price_index import repeat_listing_price_index
from forecourt.queries import plain_sql, pricing, quality
from forecourt.sources.tables import read_table
from tests.builders import make_df, collect_sorted
from tests.compare import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def key(text):
    return (text or "").strip(" ").upper() or None


def raw_rows(data_dir):
    return run_sql("FROM raw_listings", data_dir).to_pylist()


def test_tail_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in raw_rows(data_dir):
        for column in ("price", "odometer"):
            if row[column] is not None:
                values[key(row["manufacturer"]), column].append(row[column])
    estimates = collect_sorted(quality.approx_tail_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(values, 4)
    for make, column, per_mille, count, estimate in estimates:
        sorted_values = sorted(values[make, column])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.0005 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance


def test_distinct_vehicle_estimates_are_within_five_percent(spark, data_dir):
    vins_by_group = defaultdict(list)
    for row in raw_rows(data_dir):
        if key(row["vin"]) and row["posting_date"]:
            state = row["state"] and row["state"].upper()
            month = row["posting_date"].date().replace(day=1)
            for group in [
                ("month", state, month),
                ("state", state, None),
                ("all", None, None),
            ]:
                vins_by_group[group].append(key(row["vin"]))
    estimates = collect_sorted(quality.approx_distinct_vehicles(spark, data_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        group_key: len(vins) for group_key, vins in vins_by_group.items()
    }
    for *group, _, vehicle_count in estimates:
        assert vehicle_count == pytest.approx(
            len(set(vins_by_group[tuple(group)])), rel=0.05, abs=2
        )


def test_merged_sketches_do_not_double_count_vehicles(spark, awkward_dir):
    sketches_df = sketches.build_vehicle_sketches(
        read_table(spark, awkward_dir, "raw_listings")
    )
    single_load, double_load = (
        collect_sorted(sketches.combine_vehicle_sketches(df))
        for df in (sketches_df, sketches_df.union(sketches_df))
    )
    assert double_load == [
        (*group, 2 * listings, vehicles) for *group, listings, vehicles in single_load
    ]


def assert_frequent_vins(estimates, exact_counts: dict, total: int):
    assert all(row.total_listings == total for row in estimates)
    assert all(
        abs(row.listings - exact_counts[row.vin]) <= 0.0002 * total for row in estimates
    )
    assert all(exact_counts[row.vin] >= 0.0003 * total for row in estimates)
    frequent_vins = {
        vin for vin, count in exact_counts.items() if count >= 0.0005 * total
    }
    assert frequent_vins <= {row.vin for row in estimates}


def test_finds_frequent_vins(spark, data_dir):
    exact_counts = Counter(
        filter(None, (key(row["vin"]) for row in raw_rows(data_dir)))
    )
    estimates = quality.approx_frequent_vins(spark, data_dir).collect()
    assert_frequent_vins(estimates, exact_counts, exact_counts.total())


def test_frequent_vin_error_bound_holds_beyond_sketch_capacity(spark):
    vin_expr = "if(id % 3 = 0, '0', if(id % 3000 < 30, 'M' || int(sqrt(id % 3000)), string(id)))"
    raw_df = spark.range(0, 600_000, numPartitions=5).selectExpr(f"{vin_expr} AS vin")
    exact_counts = dict(raw_df.groupBy("vin").count().filter("count > 1").collect())
    assert_frequent_vins(
        sketches.approx_frequent_vins(raw_df, mergers=2).collect(),
        exact_counts,
        600_000,
    )


def test_price_index_equals_least_squares_over_all_pairs(strained, data_dir):
    timeline_sql = f"FROM ({plain_sql.render_sql('vin_price_timeline')}) ORDER BY 1, 2"
    timeline = run_sql(timeline_sql, data_dir)
    dated_listings = [
        (row["vin"], row["posting_date"].date().replace(day=1), row["listing_price"])
        for row in timeline.to_pylist()
        if row["posting_date"]
    ]
    pairs = [
        (prev[1], curr[1], math.log(curr[2] / prev[2]))
        for prev, curr in pairwise(dated_listings)
        if prev[0] == curr[0]
        and prev[1] != curr[1]
        and prev[2] <= 2 * curr[2] <= 4 * prev[2]
    ]
    connected_months = set(sorted(pair[0] for pair in pairs)[:1])
    for _ in range(24):
        connected_months |= {
            month
            for pair in pairs
            if connected_months & set(pair[:2])
            for month in pair[:2]
        }
    months = sorted(connected_months)

    index_rows = collect_sorted(pricing.repeat_listing_price_index(strained, data_dir))
    assert [row[:2] for row in index_rows] == [
        (m, sum(m in pair for pair in pairs)) for m in months
    ]
    if pairs:
        design_matrix = [
            [(month == end) - (month == start) for month in months[1:]]
            for start, end, _ in pairs
        ]
        log_levels = np.linalg.lstsq(design_matrix, [pair[2] for pair in pairs])[0]
        assert [row[2] for row in index_rows] == pytest.approx(
            [1, *np.exp(log_levels)], rel=1e-9
        )


def test_price_index_excludes_months_disconnected_from_base_month(spark):
    prices = [
        ("A", 1, 1000),
        ("A", 3, 500),
        ("B", 2, 800),
        ("B", 3, 1600),
        ("B", 4, 3201),
    ]
    prices += [("C", 5, 900), ("C", 6, 900)]
    rows = [
        {"vin": vin, "posting_date": datetime(2024, month, 9), "listing_price": price}
        for vin, month, price in prices
    ]
    assert collect_sorted(
        repeat_listing_price_index(make_df(spark, schemas.ACCEPTED_LISTING, rows))
    ) == [
        (date(2024, 1, 1), 1, 1.0),
        (date(2024, 2, 1), 1, pytest.approx(0.25)),
        (date(2024, 3, 1), 2, pytest.approx(0.5)),
    ]
