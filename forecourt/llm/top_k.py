"""Exact top-k inner product search using global score histograms.

Queries and candidates are cogrouped into bounded-size tiles, so neither side has to fit on a single
node, and scores are never stored or shuffled. In each pass, the tiles build histograms of the
scores in each query's current range, Spark sums them, and the range narrows to the bin containing
the k-th score. Once that score is known, a final pass selects the candidates at or above it.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.llm.arrays import flatten_lists
from forecourt.scale.ranking import top_per_key
from forecourt.sources.scratch import materialize_and_clean_up, materialize

BIN_BITS = 10
SCORES_PER_BATCH = 1 << 20
MAX_SCORE = (1 << 63) - 1

# One scored batch: (queries, candidate ids, score matrix, mask of valid pairs).
Scores = tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to a `vector` of floor(scale * x).

    Rows are dropped if the id or embedding is null, or if any component is null or non-finite.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    # A double can represent any floored value, and doubles from 2 ** 53 up are already integers.
    floor_expr = (
        f"x -> if(abs({scale}D * x) < 1e18D, double(floor({scale}D * x)), {scale}D * x)"
    )
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
        "bigint(vec_id) AS vec_id", f"transform(embedding, {floor_expr}) AS vector"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_tile: int = 4096,
    candidates_per_tile: int = 8192,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must come from `quantize`. Candidates with the query's own id are excluded, and ties
    are broken by ascending id. Shorter vectors are treated as zero-padded. Duplicate candidates can
    occupy several ranks, and duplicate queries each get their own results. Scores are exact but
    saturate at 64 bits. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search() -> DataFrame:
        candidate_vectors = materialize(candidates.select("vec_id", "vector"))
        query_state = materialize(
            queries.selectExpr(
                "monotonically_increasing_id() AS query", "vec_id", "vector"
            )
        )
        (num_queries, query_norm), (num_candidates, candidate_norm) = _vector_stats(
            query_state
        ), _vector_stats(candidate_vectors)
        tiles = _TileGrid(
            candidate_vectors,
            num_queries // queries_per_tile + 1,
            num_candidates // candidates_per_tile + 1,
        )

        # By Cauchy-Schwarz, all scores lie in a range of width 2 ** range_bits centred on zero.
        range_bits = (
            math.ceil(min(MAX_SCORE, query_norm * candidate_norm * 1.01)).bit_length()
            + 1
        )
        query_state = with_sql_columns(
            query_state, low=f"bigint('{-1 << range_bits - 1}')", wanted=f"{k}L"
        )
        while range_bits:
            shift = max(range_bits - BIN_BITS, 0)
            query_state = materialize(
                _refine_score_bounds(query_state, tiles, shift, 1 << range_bits - shift)
            )
            range_bits = shift

        top_candidates = tiles.map(
            query_state,
            _select_top_candidates,
            "query long, query_id long, vec_id long, score long",
        )
        ranked = top_per_key(
            top_candidates, ["query"], ["score DESC", "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    return materialize_and_clean_up(queries.sparkSession, search)


class _TileGrid:
    """A grid of `rows` query blocks by `columns` candidate blocks."""

    def __init__(self, candidates: DataFrame, rows: int, columns: int):
        self.rows, self.columns = rows, columns
        self.candidates = with_sql_columns(
            candidates,
            row=f"explode(sequence(0L, {rows - 1}))",
            column=f"pmod(xxhash64(vec_id), {columns})",
        )

    def map(
        self, queries: DataFrame, reducer: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Score all pairs and return the columns `reducer` produces from each `Scores` batch."""
        column_names = [field.split()[0] for field in schema.split(",")]
        empty_table = pa.table({name: np.zeros(0, np.int64) for name in column_names})

        def process_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            results = (
                pa.table(reducer(*scores))
                for scores in _score_candidates(tile_queries, tile_candidates)
            )
            return pa.concat_tables([empty_table, *results]).combine_chunks()

        queries = with_sql_columns(
            queries,
            row=f"pmod(xxhash64(query), {self.rows})",
            column=f"explode(sequence(0L, {self.columns - 1}))",
        )
        cogrouped = queries.groupBy("row", "column").cogroup(
            self.candidates.groupBy("row", "column")
        )
        return cogrouped.applyInArrow(process_tile, schema)


def _vector_stats(vectors: DataFrame) -> tuple[int, float]:
    """Return the vector count and the maximum L2 norm."""
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    return vectors.selectExpr("count(*)", f"coalesce(max({norm}), 0)").first()


def _refine_score_bounds(
    query_state: DataFrame, tiles: _TileGrid, shift: int, num_bins: int
) -> DataFrame:
    """Move each query's `low` to the bin of its k-th score, and deduct higher bins from `wanted`."""

    def build_histogram(
        queries: pa.Table, _ids: np.ndarray, scores: np.ndarray, valid: np.ndarray
    ):
        lower_bounds = queries["low"].to_numpy()[:, None]
        bin_indices = (scores - lower_bounds).view(np.uint64) >> shift
        rows, columns = np.nonzero(
            valid & (scores >= lower_bounds) & (bin_indices < num_bins)
        )
        flat_indices = rows * num_bins + bin_indices[rows, columns].view(np.int64)
        counts = np.bincount(flat_indices, minlength=len(queries) * num_bins).reshape(
            -1, num_bins
        )
        # Prune bins below this tile's local k-th score, as they cannot contain the global one.
        counts_above = counts.sum(1, keepdims=True) - counts.cumsum(1)
        rows, selected_bins = np.nonzero(
            (counts > 0) & (counts_above < queries["wanted"].to_numpy()[:, None])
        )
        bin_starts = lower_bounds[rows, 0] + (selected_bins << shift)
        return {
            "query": queries["query"].take(rows),
            "low": bin_starts,
            "count": counts[rows, selected_bins],
        }

    histograms = tiles.map(
        query_state, build_histogram, "query long, low long, count long"
    )
    histograms = histograms.groupBy("query", "low").agg(
        *aliased_columns(count="sum(count)")
    )
    cumulative = with_sql_columns(
        histograms,
        above="sum(count) OVER (PARTITION BY query ORDER BY low DESC) - count",
    )
    refined_bounds = (
        cumulative.join(query_state.select("query", "wanted"), "query")
        .filter("above < wanted")
        .groupBy("query")
        .agg(*aliased_columns(low="min(low)", wanted="min(wanted - above)"))
    )
    return query_state.drop("low", "wanted").join(refined_bounds, "query")


def _select_top_candidates(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, valid: np.ndarray
):
    """Select all candidates above the k-th score, plus the first `wanted` that tie with it."""
    kth_scores, max_ties = (
        queries[name].to_numpy()[:, None] for name in ("low", "wanted")
    )
    is_tied = valid & (scores == kth_scores)
    rows, columns = np.nonzero(
        valid & (scores > kth_scores) | is_tied & (is_tied.cumsum(1) <= max_ties)
    )
    return {
        "query": queries["query"].take(rows),
        "query_id": queries["vec_id"].take(rows),
        "vec_id": ids[columns],
        "score": scores[rows, columns],
    }


def _score_candidates(queries: pa.Table, candidates: pa.Table) -> Iterator[Scores]:
    if not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_matrix(candidates["vector"])
    batch_size = max(SCORES_PER_BATCH // max(len(ids), 1 << BIN_BITS), 1)
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        scores = _inner_products(_to_matrix(query_batch["vector"]), candidate_matrix)
        yield query_batch, ids, scores, query_batch["vec_id"].to_numpy()[:, None] != ids


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using Python integers where doubles could lose precision."""
    num_dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :num_dims], right[:, :num_dims]
    max_safe_value = math.sqrt(2**53 / max(num_dims, 1))
    large_left, large_right = (
        np.abs(side).max(1, initial=0) > max_safe_value for side in (left, right)
    )
    float_scores = (
        np.where(large_left[:, None], 0, left)
        @ np.where(large_right[:, None], 0, right).T
    )
    scores = float_scores.astype(np.int64)

    def multiply_exact(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        to_int = np.frompyfunc(int, 1, 1)
        products = (
            to_int(np.nan_to_num(left_rows)) @ to_int(np.nan_to_num(right_rows)).T
        )
        return np.clip(products, -MAX_SCORE, MAX_SCORE)

    if large_left.any():
        scores[large_left] = multiply_exact(left[large_left], right)
    if large_right.any():
        scores[:, large_right] = multiply_exact(left, right[large_right])
    return scores
