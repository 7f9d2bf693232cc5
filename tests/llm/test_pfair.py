import math
from collections import Counter
from fractions import Fraction
from itertools import count, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.pfair import (
    SourceSet,
    assign_slots,
    propagate_backlog,
    simulate_interval,
)
from tests.llm.corpus import collect_multiset


def make_supply(weights, block_counts):
    return SourceSet(
        [str(source) for source in range(len(weights))], weights, block_counts
    )


def compute_reference_schedule(weights, block_counts):
    """Yield (source, number, release, deadline, slot) per block, using a linear scan per slot."""
    periods = [Fraction(sum(weights), weight) for weight in weights]
    pending = sorted(
        (math.ceil((number + 1) * period), source, number, math.floor(number * period))
        for source, period in enumerate(periods)
        for number in range(block_counts[source])
    )
    for slot in count():
        if not pending:
            return
        if next_block := next((block for block in pending if block[-1] <= slot), None):
            pending.remove(next_block)
            deadline, source, number, release = next_block
            yield str(source), number, release, deadline, slot


def test_single_period_matches_hand_computed_schedule():
    schedule = make_supply([3, 2, 1], [9, 9, 9]).serve(0, 6, [])
    assert [block.source for _, block in schedule] == [0, 1, 0, 1, 0, 2]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 15)), min_size=1, max_size=9),
    st.sets(st.integers(1, 120), max_size=30),
)
def test_partitioned_schedule_matches_sequential_for_any_split_points(
    sources, split_points
):
    weights, block_counts = zip(*sources)
    source_set = make_supply(weights, block_counts)
    boundaries = sorted({0, *split_points, *source_set.borders(3)})
    simulations = [
        simulate_interval(source_set, start, end) for start, end in pairwise(boundaries)
    ]
    actual = [
        (str(block.source), block.number, block.release, block.deadline, slot)
        for start, end, backlog in propagate_backlog(source_set, simulations)
        for slot, block in source_set.serve(
            start, end, source_set.newest(backlog, start)
        )
    ]
    assert actual == list(compute_reference_schedule(weights, block_counts))
    assert all(release <= slot < deadline for *_, release, deadline, slot in actual)


def test_intervals_are_balanced_when_most_slots_are_idle():
    source_set = make_supply([10**9, 3 * 10**9, 1], [4000, 1000, 5000])
    sizes = [
        len(list(source_set.serve(*interval, [])))
        for interval in pairwise(source_set.borders(10))
    ]
    assert sizes == pytest.approx([1000] * 10, abs=5)


def test_distributed_schedule_matches_sequential(spark):
    weights = [100_003, 70_001, 997, 31_337, 5003]
    block_counts = [150, 90, 2, 60, 5]
    slots_df = assign_slots(
        spark, make_supply(weights, block_counts), blocks_per_stretch=40
    )
    assert collect_multiset(slots_df, "*") == Counter(
        compute_reference_schedule(weights, block_counts)
    )


def test_long_schedule_meets_quotas_exactly(spark):
    quotas = [200_003, 99_991, 7, 1]
    stats_df = assign_slots(
        spark, make_supply(quotas, quotas), blocks_per_stretch=50_000
    ).selectExpr(
        "count(DISTINCT slot)",
        "max(slot) + 1",
        "count_if(release <= slot AND slot < deadline)",
    )
    assert tuple(stats_df.first()) == (sum(quotas),) * 3


def test_handles_empty_sources_and_rejects_slot_overflow(spark):
    assert assign_slots(spark, make_supply([], [])).count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        assign_slots(spark, make_supply([1, 10**30], [1, 1]))
