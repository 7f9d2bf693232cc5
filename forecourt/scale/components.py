"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the neighbour with the lowest seeded hash. The graph shrinks
by a constant factor per iteration regardless of topology, so long chains converge in O(log n)
iterations, and no component has to be collected into a single task.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.scale.joins import skew_safe_join
from forecourt.sources.scratch import materialize

# One million edges at the default Arrow batch size, which need about 200 MB of memory to process.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, given edges with integer endpoints `a` and `b`.

    The component ID is the ID of an arbitrary node in that component.
    """
    mappings = []
    edges = materialize(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b").distinct())
    while not mappings or not edges.isEmpty():
        stars = materialize(_build_local_stars(edges, seed=len(mappings)))
        mapping = materialize(
            stars.groupBy("node").agg(
                *aliased_columns(component="min_by(centre, struct(lot, centre))")
            )
        )
        mappings.append(mapping)
        edges = materialize(_contract_edges(stars, mapping))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = skew_safe_join(
            mapping, final_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _build_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Link each node to the reachable `centre` with the lowest hash (`lot`) per chunk of edges.

    This preserves connectivity and compresses paths, reducing the number of iterations.
    """

    def build_stars(chunk: pa.Table) -> pa.Table:
        a, b, hash_a, hash_b = (column.to_numpy() for column in chunk)
        nodes, first_indices, endpoint_indices = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        hashes = np.append(hash_a, hash_b)[first_indices]
        # Union-find with nodes indexed in hash order: each edge links its higher root to the lower.
        hash_order = np.argsort(hashes)
        left, right = np.argsort(hash_order)[endpoint_indices].reshape(2, -1)
        root = np.arange(len(nodes))
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        return pa.table({"node": nodes, "centre": nodes[root], "lot": hashes[root]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            yield from build_stars(pa.Table.from_batches(chunk)).to_batches(
                max_chunksize=65_536
            )

    hashed_edges = with_sql_columns(
        edges, lot_a=f"xxhash64({seed}, a)", lot_b=f"xxhash64({seed}, b)"
    )
    return hashed_edges.mapInArrow(
        process_partition, "node bigint, centre bigint, lot bigint"
    )


def _contract_edges(stars: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their components, dropping self-loops and duplicates."""
    centre_mapping = mapping.selectExpr("node AS centre", "component AS other")
    return (
        skew_safe_join(
            skew_safe_join(stars.filter("node != centre"), mapping, ["node"]),
            centre_mapping,
            ["centre"],
        )
        .filter("component != other")
        .selectExpr("least(component, other) AS a", "greatest(component, other) AS b")
        .distinct()
    )
