"""Exact top-k inner product search with block-max pruning.

The corpus is partitioned into shards and the queries into batches, and each (batch, shard) tile
is searched independently. A shard is split into blocks of consecutive ids. Each dimension yields
two *terms*, its positive and negative directions, and each block stores the maximum of every term.
The query-weighted sum of these maxima is an upper bound on the block's scores, so a query visits
blocks in descending bound order and stops at the first that cannot beat its k-th best result.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from finishline.errors import FinishlineError
from finishline.llm.batches import concat_ranges, run_start_mask
from finishline.llm.frames import id_column, materialize
from finishline.runtime import require_columns

# Queries processed together, and the maximum blocks each visits between pruning checks.
_QUERIES_PER_BATCH = 1024
_BLOCKS_PER_ROUND = 64
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize embeddings as ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Embeddings that are null or contain a null, NaN or infinite component are dropped.
    """
    require_columns(embeddings, ["vec_id", "embedding"], "Quantising")
    components = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity.
    is_finite = forall(components, lambda value: F.abs(value) < math.inf)
    vector = transform(components, lambda value: floor(value * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 32,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties go to the smaller ``vec_id``, and
    a query with fewer than ``k`` candidates returns them all. A task holds about ``tile_rows``
    rows from each side and emits at most ``k`` rows per query and shard.

    Rows with a null id or vector are ignored. Shorter vectors are zero-padded, null components
    count as zero, and scores are clamped to the signed 64-bit range. Duplicate corpus rows are
    separate candidates. Identical queries are deduplicated, and queries that share only an id are
    ranked separately. Empty input gives no rows. Other columns are not read.
    """
    if min(k, block_rows, tile_rows) < 1:
        raise FinishlineError("k, block_rows and tile_rows must be positive")
    corpus = materialize(_select_vectors(corpus), "corpus")
    queries = materialize(_select_vectors(queries).distinct(), "queries")
    n_batches = max(math.ceil(queries.count() / tile_rows), 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(corpus.count() / tile_rows), math.ceil(parallelism / n_batches)
    )

    id_range = call_function("div", col("vec_id"), lit(block_rows))
    corpus = corpus.withColumn("shard", pmod(F.hash(id_range), lit(n_shards)))
    queries = queries.withColumn("variant", xxhash64("vec_id", "vector"))
    queries = queries.withColumn("batch", pmod(F.hash("variant"), lit(n_batches)))

    def search_tile(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        query_rows, ids, scores = _search_tile(
            query_batch, shard, k, exclude_self, block_rows
        )
        query_batch = query_batch.select(["vec_id", "variant"]).take(query_rows)
        return pa.table(
            [*query_batch.columns, ids, scores],
            ["query_id", "variant", "vec_id", "score"],
        )

    tiles = queries.withColumn("shard", _explode_range(n_shards)).groupBy(
        "batch", "shard"
    )
    candidates = tiles.cogroup(
        corpus.withColumn("batch", _explode_range(n_batches)).groupBy("batch", "shard")
    ).applyInArrow(search_tile, "query_id long, variant long, vec_id long, score long")
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _select_vectors(df: DataFrame) -> DataFrame:
    require_columns(df, ["vec_id", "vector"], "Search")
    return df.select(id_column("vec_id"), col("vector").cast("array<long>")).dropna()


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


class BlockIndex:
    """Block-max index over a shard sorted by id, with a forward index and term maxima per block.

    Results are compared by an integer ranking key (see ``_merit``): the score times the row count,
    plus the number of later rows. The key also breaks ties, so blocks of identical vectors are
    pruned too.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.block_rows = block_rows
        self.firsts = np.arange(0, len(ids), block_rows)
        terms = np.hstack([self.vectors, -self.vectors])
        self.term_maxima = np.maximum.reduceat(terms, self.firsts)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row index, id and score of each result, ordered best first per query."""
        terms = np.maximum(np.hstack([queries, -queries]), 0)
        upper_bounds = self._merit(terms @ self.term_maxima.T, self.firsts)
        visit_order = np.argsort(-upper_bounds, axis=1)
        upper_bounds = np.take_along_axis(upper_bounds, visit_order, axis=1)

        min_key = -math.inf if upper_bounds.dtype == object else _LONG.min
        thresholds = np.full(len(queries), min_key, upper_bounds.dtype)
        query_rows = np.empty(0, np.int64)
        rank_keys = np.empty(0, upper_bounds.dtype)
        n_visited = 0
        while True:
            round_slice = slice(
                n_visited, n_visited + min(n_visited + 1, _BLOCKS_PER_ROUND)
            )
            active_queries, round_offsets = np.nonzero(
                upper_bounds[:, round_slice] > thresholds[:, None]
            )
            if not len(active_queries):
                break
            blocks = visit_order[active_queries, n_visited + round_offsets]
            block_order = np.argsort(blocks, kind="stable")
            starts = np.flatnonzero(run_start_mask(blocks[block_order]))
            visits = zip(
                blocks[block_order[starts]],
                np.split(active_queries[block_order], starts[1:]),
            )
            candidates = [
                self._score_block(*visit, queries, thresholds, excluded_ids)
                for visit in visits
            ]
            query_rows, rank_keys = map(
                np.concatenate, zip((query_rows, rank_keys), *candidates)
            )
            rank_order = np.lexsort((-rank_keys, query_rows))
            query_rows = query_rows[rank_order]
            rank_keys = rank_keys[rank_order]
            ranks = np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
            thresholds[query_rows[ranks == k - 1]] = rank_keys[ranks == k - 1]
            query_rows = query_rows[ranks < k]
            rank_keys = rank_keys[ranks < k]
            n_visited = round_slice.stop

        n_rows = len(self.ids)
        return (
            query_rows,
            self.ids[n_rows - 1 - (rank_keys % n_rows).astype(np.int64)],
            rank_keys // n_rows,
        )

    def _score_block(self, block, query_rows, queries, thresholds, excluded_ids):
        """Score one block for the given queries, keeping results above their current k-th best."""
        self.blocks_scored += len(query_rows)
        positions = np.arange(
            self.firsts[block], min((block + 1) * self.block_rows, len(self.ids))
        )
        rank_keys = self._merit(
            queries[query_rows] @ self.vectors[positions].T, positions
        )
        is_candidate = rank_keys > thresholds[query_rows, None]
        if excluded_ids is not None:
            is_candidate &= excluded_ids[query_rows, None] != self.ids[positions]
        return query_rows[np.nonzero(is_candidate)[0]], rank_keys[is_candidate]

    def _merit(self, scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        n_rows = len(self.ids)
        int_scores = scores if scores.dtype == object else scores.astype(np.int64)
        return int_scores * n_rows + (n_rows - 1 - positions).astype(int_scores.dtype)


def _search_tile(
    query_batch: pa.Table, shard: pa.Table, k: int, exclude_self: bool, block_rows: int
):
    if not query_batch.num_rows or not shard.num_rows:
        return np.empty((3, 0), np.int64)
    matrix = _to_matrix(
        pa.chunked_array([*query_batch["vector"].chunks, *shard["vector"].chunks])
    )
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    score_bound = max_abs**2 * matrix.shape[1]
    # float64 multiplies fastest and is exact below 2**53. Otherwise, fall back to Python integers.
    use_float64 = score_bound < 2**53 and (score_bound + 1) * shard.num_rows < _LONG.max
    queries, vectors = np.split(
        matrix.astype(np.float64 if use_float64 else object), [query_batch.num_rows]
    )
    index = BlockIndex(shard["vec_id"].to_numpy(), vectors, block_rows)
    query_ids = query_batch["vec_id"].to_numpy()
    results = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        span = slice(start, start + _QUERIES_PER_BATCH)
        query_rows, ids, scores = index.search(
            queries[span], k, query_ids[span] if exclude_self else None
        )
        results.append(
            (
                start + query_rows,
                ids,
                np.clip(scores, _LONG.min, _LONG.max).astype(np.int64),
            )
        )
    return map(np.concatenate, zip(*results))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    flat_indices = concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    matrix.ravel()[flat_indices] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix
