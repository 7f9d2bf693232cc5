"""Proportionate-fair (Pfair) scheduling of blocks from weighted sources into one stream.

For a source with share `s` of the stream, block `j` is released at slot floor(j / s) and is due
before slot ceil((j + 1) / s). Each slot goes to the released block with the earliest deadline. This
meets all deadlines, so no source is ever a whole block ahead of or behind its share (Baruah, Cohen,
Plaxton and Varvel, 1996).

The slots are partitioned into *intervals*, which are scheduled in parallel (Dekel and Sahni, 1983):

1. Simulate each interval with an empty initial backlog.
2. Derive the actual backlog at each boundary from the results (at most one entry per source).
3. Reschedule each interval with its backlog. The result matches a sequential run over all slots.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

BLOCKS_PER_INTERVAL = 250_000
BLOCKS_PER_BATCH = 10_000
# Caps intervals * sources, the state collected to the driver. Beyond this, intervals get longer.
MAX_BOUNDARY_ENTRIES = 2_000_000

SIMULATIONS_SCHEMA = (
    "start long, end long, idle long, unserved array<int>, early array<int>"
)
SLOTS_SCHEMA = "source string, block long, release long, deadline long, slot long"


class Block(NamedTuple):
    """A block of a source. Blocks are ordered by deadline, with ties broken by source index."""

    deadline: int
    source: int
    number: int
    release: int


class SourceSet:
    """The sources to schedule, each with a name, a positive integer weight and a block count."""

    def __init__(
        self, names: Sequence[str | None], weights: Sequence[int], blocks: Sequence[int]
    ):
        self.names = names
        self.weights = weights
        self.blocks = blocks
        self._period = sum(weights)

    def last_deadlines(self) -> list[int]:
        """Return the deadline of each source's last block."""
        return [
            self._block(source, count - 1).deadline
            for source, count in enumerate(self.blocks)
        ]

    def newest(self, source_indices: Iterable[int], slot: int) -> list[Block]:
        """Return the latest block released before `slot` for each of the given sources."""
        return [
            self._block(source, self._released(source, slot) - 1)
            for source in source_indices
        ]

    def serve(
        self, start: int, end: int, backlog: list[Block]
    ) -> Iterator[tuple[int, Block]]:
        """Yield (slot, block) pairs in [start, end), leaving unscheduled blocks in `backlog`."""
        release_queue = []

        def enqueue_release(source: int, block_index: int) -> None:
            block = self._block(source, block_index)
            if block_index < self.blocks[source] and block.release < end:
                heapq.heappush(release_queue, (block.release, block))

        for source in range(len(self.names)):
            enqueue_release(source, self._released(source, start))
        heapq.heapify(backlog)
        slot = start
        while slot < end and (backlog or release_queue):
            if not backlog:
                slot = release_queue[0][0]
            while release_queue and release_queue[0][0] == slot:
                _, block = heapq.heappop(release_queue)
                heapq.heappush(backlog, block)
                enqueue_release(block.source, block.number + 1)
            yield slot, heapq.heappop(backlog)
            slot += 1

    def borders(self, num_intervals: int) -> list[int]:
        """Return boundary slots that split the stream into intervals with similar block counts."""
        shares = (weight / self._period for weight in self.weights)
        deadlines, blocks, shares = zip(
            *sorted(zip(self.last_deadlines(), self.blocks, shares))
        )
        # The release rate is constant between the slots at which sources are exhausted.
        active_share = np.append(np.cumsum(shares[:0:-1])[::-1], 0)
        released = np.cumsum(blocks) + active_share * deadlines
        splits = np.interp(
            np.linspace(0, sum(blocks), num_intervals, False),
            [0, *released],
            [0, *deadlines],
        )
        return sorted(
            {*(min(int(split), deadlines[-1]) for split in splits), deadlines[-1]}
        )

    def _block(self, source: int, index: int) -> Block:
        period = self._period
        weight = self.weights[source]
        return Block(
            -(-(index + 1) * period // weight), source, index, index * period // weight
        )

    def _released(self, source: int, slot: int) -> int:
        return min(-(-slot * self.weights[source] // self._period), self.blocks[source])


def assign_slots(
    spark: SparkSession,
    sources: SourceSet,
    blocks_per_stretch: int = BLOCKS_PER_INTERVAL,
) -> DataFrame:
    """Return one row per `block` of each `source`, with its `release`, `deadline` and `slot`.

    The result is empty if there are no sources. `blocks_per_stretch` sets the target interval size
    and does not affect the result.
    """
    if max(sources.last_deadlines(), default=0) >= 1 << 63:
        raise ValueError(
            "a weight is so small that the slots of its source exceed 64 bits"
        )
    if not sources.names:
        return spark.createDataFrame([], SLOTS_SCHEMA)
    target_count = sum(sources.blocks) // blocks_per_stretch + 1
    intervals = list(
        pairwise(
            sources.borders(
                min(target_count, MAX_BOUNDARY_ENTRIES // len(sources.names) + 1)
            )
        )
    )
    interval_ids = spark.range(len(intervals), numPartitions=len(intervals))

    def run_simulations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field_types = [pa.int64()] * 3 + [pa.list_(pa.int32())] * 2
        for batch in batches:
            for interval_id in batch["id"].to_pylist():
                result = simulate_interval(sources, *intervals[interval_id]).asDict()
                yield pa.RecordBatch.from_pylist(
                    [result], pa.schema(zip(result, field_types))
                )

    def schedule_intervals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = pa.array(sources.names, pa.string())
        for batch in batches:
            for start, end, backlog_sources in zip(*batch.to_pydict().values()):
                schedule = sources.serve(
                    start, end, sources.newest(backlog_sources, start)
                )
                while rows := [
                    (*block, slot) for slot, block in islice(schedule, BLOCKS_PER_BATCH)
                ]:
                    deadline, source, block_index, release, slot = map(
                        pa.array, zip(*rows)
                    )
                    yield pa.record_batch(
                        [names.take(source), block_index, release, deadline, slot],
                        ["source", "block", "release", "deadline", "slot"],
                    )

    simulations = sorted(
        interval_ids.mapInArrow(run_simulations, SIMULATIONS_SCHEMA).collect()
    )
    backlogs = spark.createDataFrame(
        list(propagate_backlog(sources, simulations)),
        "start long, end long, waiting array<int>",
    )
    return backlogs.repartition(len(intervals)).mapInArrow(
        schedule_intervals, SLOTS_SCHEMA
    )


def simulate_interval(sources: SourceSet, start: int, end: int) -> Row:
    """Simulate an interval with an empty initial backlog and return its final state.

    `idle` counts unused slots, and `unserved` lists the sources whose latest block is unscheduled.
    `early` lists those whose latest block was scheduled but could be deferred to a later interval.
    """
    backlog, early, idle = [], [], end - start
    for _, block in sources.serve(start, end, backlog):
        idle -= 1
        if block.deadline > end:
            early.append(block.source)
    return Row(
        start=start,
        end=end,
        idle=idle,
        unserved=[b.source for b in backlog],
        early=early,
    )


def propagate_backlog(
    sources: SourceSet, simulations: Iterable[Row]
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield the start, end and initially backlogged sources of each consecutive interval.

    Backlogged blocks fill the idle slots first. Each extra one defers the lowest-priority block.
    """
    backlog = []
    for start, end, idle, unserved, early in simulations:
        yield start, end, [block.source for block in backlog]
        deferred = heapq.nlargest(
            len(backlog) - idle, backlog + sources.newest(early, end)
        )
        backlog = deferred + sources.newest(unserved, end)
