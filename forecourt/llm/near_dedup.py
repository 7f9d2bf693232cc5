"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF word shingles.

Each text gets a signature from improved consistent weighted sampling (Ioffe, 2010), which is split
into bands. Two texts share an edge if they match in a band and their weighted Jaccard similarity,
computed from the full vectors, meets the threshold. Clusters are the connected components.

Candidate pairs are never materialized. Likely matches are assigned to the same *primary block*,
which has a bounded size and is clustered by one task. If a band still spans several clusters, the
texts outside its largest cluster are also compared against the primary blocks of the band's other
texts, in *secondary blocks*. A group of any size therefore costs about one comparison per text,
and no edge is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.llm.arrays import flatten_lists, concat_ranges, mix64
from forecourt.llm.rows import digest, select_rows_by_key, row_key, text_or_empty
from forecourt.llm.shingle_weights import build_shingle_vectors
from forecourt.scale.components import connected_components
from forecourt.scale.joins import skew_safe_join
from forecourt.sources.scratch import materialize_and_clean_up, materialize

SHINGLES_PER_BLOCK = 500_000
# Per-row overhead added to each text's shingle count, to cap the rows in a block of short texts.
SHINGLES_PER_ROW = 250
MINHASH_BATCH_SIZE = 256
RANDOM_PIVOTS = 3
# Weights are stored as float32, so rounding error must not reject a pair exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters that determine whether two texts are near duplicates."""

    threshold: float = 0.8
    words: int = 5
    smoothing: float = 0.01
    """Shingles in less than roughly this fraction of documents get nearly equal weights. With 0
    (plain IDF), the text shared by a large group would be underweighted relative to its edits."""
    bands: int = 25
    samples_per_band: int = 5
    """With the default banding, a pair with similarity 0.8 shares a band 99.995% of the time."""
    seed: int = 0


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's lowest id), `class_size` and `kept`.

    Exactly one row per cluster is kept, even if entire rows are duplicated: the one with the lowest
    id, nulls last. Identical texts always share a cluster, including null and empty ones. A text
    with no words only matches identical texts. `shingles_per_block` does not affect the result.
    """
    return _cluster_documents(documents, config, shingles_per_block).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, unchanged."""
    clusters = _cluster_documents(documents, config, SHINGLES_PER_BLOCK)
    return select_rows_by_key(documents, clusters.filter("kept").select("row_key"))


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return one sample per seed, with collision probability equal to the weighted Jaccard."""
    samples = np.zeros(len(seeds), np.uint64)
    min_ranks = np.full(len(seeds), np.inf, np.float32)
    seed_idx = np.arange(len(seeds))
    for start in range(0, len(shingles), MINHASH_BATCH_SIZE):
        batch = slice(start, start + MINHASH_BATCH_SIZE)
        # Ioffe's r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1), derived only from seed and shingle.
        bits = mix64(seeds[:, None] ^ shingles[batch])
        uniform = (bits.view(np.uint16) + np.float32(0.5)) * np.float32(2**-16)
        r, c = (-np.log(uniform[:, n::4] * uniform[:, n + 1 :: 4]) for n in (0, 2))
        beta = (bits * (seeds[:, None] | 1)).view(np.uint16)[:, 3::4] * np.float32(
            2**-16
        )

        level = np.floor(np.log(weights[batch]) / r + beta)
        rank = np.log(c) - r * (level - beta + 1)
        min_idx = rank.argmin(1)
        is_lower = rank[seed_idx, min_idx] < min_ranks
        levels = level[seed_idx, min_idx].astype(np.int64).view(np.uint64)
        sample = mix64(shingles[batch][min_idx]) + levels
        samples[is_lower], min_ranks[is_lower] = (
            sample[is_lower],
            rank[seed_idx, min_idx][is_lower],
        )
    return samples


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig, block_size: int
) -> DataFrame:
    components = materialize_and_clean_up(
        documents.sparkSession,
        lambda: _find_similarity_components(documents, config, block_size),
    )
    keyed_rows = documents.select(
        "doc_id",
        row_key().alias("row_key"),
        digest(text_or_empty()).alias("content"),
        monotonically_increasing_id().alias("ticket"),
    )
    members = with_sql_columns(
        materialize(skew_safe_join(keyed_rows, components, ["content"], "left")),
        content="if(component IS NULL, content, NULL)",
        claim="struct(doc_id IS NULL, doc_id, row_key, ticket)",
    )
    keys = ["component", "content"]
    clusters = members.groupBy(*keys).agg(
        *aliased_columns(best="min(claim)", class_size="count(*)")
    )
    return skew_safe_join(members, clusters, keys).selectExpr(
        "doc_id",
        "best.doc_id AS class_id",
        "class_size",
        "claim = best AS kept",
        "row_key",
    )


def _find_similarity_components(
    documents: DataFrame, config: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the connected `component` of each `content` hash that has a near duplicate."""
    threshold = config.threshold - ROUNDING_TOLERANCE

    def build_nodes() -> DataFrame:
        # A text cannot match any other if the shared fraction of its weight is below the threshold.
        vectors = build_shingle_vectors(
            documents, config.words, config.smoothing, threshold
        )
        return with_sql_columns(
            _with_lsh_bands(vectors, config),
            node="monotonically_increasing_id()",
            load=f"size(shingles) + {SHINGLES_PER_ROW}",
        )

    nodes = materialize_and_clean_up(documents.sparkSession, build_nodes)
    bands = materialize(_shared_bands(nodes))
    primary = materialize(
        _cluster_within_blocks(
            nodes, _assign_primary_blocks(bands, block_size), threshold
        )
    )
    edges = primary.select("node", "root")
    secondary = materialize(
        _assign_secondary_blocks(bands, primary.filter("resident"), block_size)
    )
    if not secondary.isEmpty():
        edges = edges.union(
            _cluster_within_blocks(nodes, secondary, threshold).select("node", "root")
        )
    components = connected_components(edges.filter("node != root").toDF("a", "b"))
    return nodes.select("node", "content").join(components, "node").drop("node")


def _with_lsh_bands(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    shape = config.bands, config.samples_per_band
    seeds = mix64(
        np.arange(np.prod(shape), dtype=np.uint64) + np.uint64(config.seed << 32)
    )

    def hash_bands(
        content: pa.Scalar,
        shingles: pa.Scalar,
        weights: pa.Scalar,
        unique_weight: pa.Scalar,
    ):
        shingles = shingles.values.to_numpy().view(np.uint64)
        weights = weights.values.to_numpy()
        if unique_weight.as_py():
            # Collapsing the shingles unique to this text into one does not change the similarity.
            shingles = np.append(shingles, np.frombuffer(content.as_py(), np.uint64, 1))
            weights = np.append(weights, np.float32(unique_weight.as_py()))
        samples = mix64(weighted_minhash(shingles, weights, seeds) ^ seeds)
        return samples.reshape(shape).sum(1).view(np.int64)

    def append_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = pa.array(map(hash_bands, *batch.columns), pa.list_(pa.int64()))
            yield batch.append_column("bands", bands)

    return vectors.mapInArrow(
        append_bands, f"{vectors.schema.toDDL()}, bands array<long>"
    )


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """Return each `band` hash shared by multiple nodes, with each `node` and the band's `leader`.

    The leader has the lowest unique-shingle weight (`private`), so it is most likely the original.
    """
    banded = nodes.selectExpr("explode(bands) AS band", "node", "load", "private")
    leaders = banded.groupBy("band").agg(
        *aliased_columns(leader="min(struct(private, node))", n="count(*)")
    )
    return skew_safe_join(
        banded.drop("private"), leaders.filter("n > 1").drop("n"), ["band"]
    )


def _assign_primary_blocks(bands: DataFrame, block_size: int) -> DataFrame:
    """Group nodes into blocks by their minimum leader, salting large groups into several blocks.

    A few pivot nodes are replicated to all of a group's blocks to keep cluster labels consistent.
    """
    nodes = bands.groupBy("node", "load").agg(*aliased_columns(camp="min(leader).node"))
    pivot_exprs = (
        f"min_by(node, xxhash64(node, {seed}))" for seed in range(RANDOM_PIVOTS)
    )
    groups = nodes.groupBy("camp").agg(
        *aliased_columns(
            blocks=f"sum(load) DIV {block_size} + 1",
            pivots=f"array_distinct(array(camp, {', '.join(pivot_exprs)}))",
        )
    )
    salt_expr = "pmod(xxhash64(node), blocks)"
    members = skew_safe_join(nodes, groups, ["camp"]).selectExpr(
        "node",
        f"xxhash64(camp, {salt_expr}) AS block",
        "true AS resident",
        "false AS pivot",
    )
    pivots = with_sql_columns(
        with_sql_columns(groups, node="explode(pivots)"),
        part="explode(sequence(0, blocks - 1))",
    )
    pivots = pivots.selectExpr("node", "xxhash64(camp, part)", "false", "true")
    assignments = members.union(pivots).groupBy("node", "block")
    return with_sql_columns(
        assignments.agg(
            *aliased_columns(resident="bool_or(resident)", pivot="bool_or(pivot)")
        ),
        root="node",
        seeks="true",
    )


def _assign_secondary_blocks(
    bands: DataFrame, primary: DataFrame, block_size: int
) -> DataFrame:
    """Co-locate every pair of nodes that share a band but neither a cluster nor a primary block."""
    band_members = bands.drop("leader").join(
        primary.select("node", "block", "root"), "node"
    )
    split_bands = (
        band_members.groupBy("band", "root")
        .count()
        .groupBy("band")
        .agg(
            *aliased_columns(
                largest="max(struct(count, root)).root", classes="count(*)"
            )
        )
        .filter("classes > 1")
    )
    band_members = materialize(skew_safe_join(band_members, split_bands, ["band"]))
    target_blocks = band_members.selectExpr("band", "block AS host").distinct()
    probes = materialize(
        skew_safe_join(band_members.filter("root != largest"), target_blocks, ["band"])
        .filter("host != block")
        .selectExpr("node", "load", "root", "host AS block")
        .distinct()
    )
    # Salt blocks that receive many probe rows, replicating the block's members for each salt.
    salt_counts = probes.groupBy("block").agg(
        *aliased_columns(parties=f"sum(load) DIV {block_size} + 1")
    )
    salted_probes = with_sql_columns(
        skew_safe_join(probes, salt_counts, ["block"]),
        party="pmod(xxhash64(node), parties)",
        seeks="true",
    )
    block_members = with_sql_columns(
        primary.join(salt_counts, "block"),
        party="explode(sequence(0, parties - 1))",
        seeks="false",
    )
    columns = "node", "xxhash64(block, party) AS block", "root", "seeks"
    assignments = salted_probes.selectExpr(*columns).union(
        block_members.selectExpr(*columns)
    )
    return with_sql_columns(assignments, resident="NOT seeks", pivot="false")


def _cluster_within_blocks(
    nodes: DataFrame, assignments: DataFrame, threshold: float
) -> DataFrame:
    """Cluster the nodes in each `block` and label each with its block-local cluster `root`."""

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("pivot", "descending"), ("node", "ascending")])
        roots = pa.array(_union_similar_rows(block, threshold))
        return block.select(["node", "block", "resident"]).append_column("root", roots)

    assigned_nodes = assignments.hint("shuffle_hash").join(
        nodes.drop("content", "load"), "node"
    )
    schema = "node long, block long, resident boolean, root long"
    return assigned_nodes.groupBy("block").applyInArrow(cluster_block, schema)


def _union_similar_rows(block: pa.Table, threshold: float) -> np.ndarray:
    """Merge the cluster of each probe row (`seeks` is true) with the clusters of similar rows."""
    shingles, offsets = flatten_lists(block["shingles"])
    weights = flatten_lists(block["weights"])[0].astype(float)
    bands = flatten_lists(block["bands"])[0].reshape(len(block), -1)
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    lengths = np.diff(offsets)
    shared_weights = np.add.reduceat(weights, offsets[:-1])
    totals = shared_weights + block["private"].to_numpy()

    def filter_similar(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps >= threshold * (totals[row] + totals[candidates] - overlaps)
        ]

    roots = block["root"].to_numpy().copy()
    unvisited = np.ones(len(block), bool)
    probe_vector = np.zeros(len(vocabulary))
    for row in np.flatnonzero(block["seeks"].to_numpy()):
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (roots != roots[row]))
        candidates = filter_similar(
            row, candidates, np.minimum(shared_weights[row], shared_weights[candidates])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(1)]
        if not len(candidates):
            continue
        probe_slice = slice(*offsets[row : row + 2])
        candidate_idx = concat_ranges(offsets[candidates], lengths[candidates])
        probe_vector[shingles[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_vector[shingles[candidate_idx]], weights[candidate_idx]
        )
        probe_vector[shingles[probe_slice]] = 0
        overlaps = np.add.reduceat(
            min_weights, lengths[candidates].cumsum() - lengths[candidates]
        )
        merge_mask = np.isin(
            roots, roots[[row, *filter_similar(row, candidates, overlaps)]]
        )
        roots[merge_mask] = roots[merge_mask.argmax()]
    return roots
