"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each vector dimension is treated as a term. The corpus is partitioned into shards and the queries
into blocks, both of bounded size. Each (shard, block) pair indexes its shard and runs its queries,
then the per-shard top results are merged. Sparser vectors require reading fewer postings.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName
from coinloom.llm.expressions import let, total
from coinloom.session import get_shuffle_partitions
from coinloom.sources.workspace import materialize

SHARD_ROWS = 8_192
BLOCK_QUERIES = 8_192

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9e18
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: ColumnOrName, scale: int) -> Column:
    """Quantise a vector to integer weights by applying ``floor(scale * x)`` to each component.

    Returns null if the vector is null, has a null or non-finite component, or has a norm large
    enough that its scores could overflow.
    """

    def floor_if_in_range(scaled: Column) -> Column:
        squared_norm = total(F.transform(scaled, lambda x: x * x), "double")
        return F.when(
            squared_norm < _MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
        )

    return let(
        F.transform(vector, lambda x: scale * x.cast("double")), floor_if_in_range
    )


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and integer ``weights``; other columns are ignored. A query never
    matches a row with its own id. Ranks start at 1, and ties go to the smaller id. Rows with a null
    id or vector are dropped, and the rest are deduplicated. Different queries with the same id
    share one ranking. Shorter or empty vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    spark = corpus.sparkSession
    n_shards = max(1, ceil(corpus.count() / shard_rows))
    n_cores = spark.sparkContext.defaultParallelism
    # The corpus is replicated once per block, so use full blocks unless that leaves cores idle.
    n_blocks = max(ceil(queries.count() / block_queries), ceil(n_cores / n_shards))
    # (shard, block) pairs are small but CPU-heavy, so Spark must not coalesce their partitions.
    n_tasks = min(n_shards * n_blocks, get_shuffle_partitions(spark))
    # Each task handles adjacent shards of one block and merges their hits before the shuffle.
    task_id = (
        (F.col("block").cast("bigint") * n_shards + F.col("shard"))
        * n_tasks
        / (n_shards * n_blocks)
    )

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash("vec_id", "weights"), F.lit(n_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        partitioned_df = replicated_df.withColumn(
            "task", task_id.cast("int")
        ).repartitionById(n_tasks, "task")
        return partitioned_df.groupBy("task", "shard", "block")

    hits = (
        replicate_and_group(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(replicate_and_group(corpus, "shard", n_shards, "block", n_blocks))
        .applyInArrow(lambda block, shard: _search_shard(block, shard, k), _HIT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class ShardIndex:
    """Inverted index of one shard: posting lists and score bounds, with rows sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._by_term = np.ascontiguousarray(self._vectors.T)
        self._highest = self._by_term.max(axis=1, initial=0)
        self._lowest = self._by_term.min(axis=1, initial=0)
        self.postings = list(map(_build_posting_list, self._by_term))

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, excluding ``query_id``."""
        bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        pending_terms = terms[np.argsort(bounds[terms])].tolist()
        rows = np.flatnonzero(self._ids != query_id)
        scores, threshold = self._traverse_essential(
            query, bounds, pending_terms, rows, k
        )

        remaining_bound = sum(bounds[pending_terms].tolist())
        for term in reversed(pending_terms):
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[competitive]
            scores = scores[competitive] + query[term] * self._by_term[term][rows]
            remaining_bound -= int(bounds[term])
        rows = rows[scores >= threshold]
        scores = scores[scores >= threshold]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _traverse_essential(
        self,
        query: np.ndarray,
        bounds: np.ndarray,
        pending_terms: list[int],
        rows: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, int]:
        """Pop and score ``pending_terms`` until the rest alone cannot put a row in the top ``k``.

        Returns the rows' partial scores and the threshold, a lower bound on the k-th best score.
        Each time the remaining bound halves, the top candidates are fully scored to tighten it.
        """
        scores = np.zeros(len(self._ids), np.int64)
        threshold = np.iinfo(np.int64).min
        remaining_bound = sum(bounds.tolist())
        update_at = remaining_bound // 2
        while pending_terms and remaining_bound >= threshold:
            term = pending_terms.pop()
            posting_rows, weights = self.postings[term]
            scores[posting_rows] += query[term] * weights
            remaining_bound -= int(bounds[term])
            if remaining_bound <= update_at and len(rows) >= k:
                top_rows = rows[
                    np.argpartition(-scores[rows], min(4 * k, len(rows) - 1))[: 4 * k]
                ]
                threshold = max(
                    threshold, int(np.sort(self._vectors[top_rows] @ query)[-k])
                )
                update_at = remaining_bound // 2
        return scores[rows], threshold


def _build_posting_list(weights: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return a term's row indices and weights. Dense terms use a full slice instead of indices."""
    rows = np.flatnonzero(weights)
    return (
        (slice(None), weights)
        if 2 * len(rows) > len(weights)
        else (rows, weights[rows])
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("weights").cast("array<bigint>")
    )
    has_no_nulls = F.forall("weights", lambda weight: weight.isNotNull())
    return materialize(
        typed_df.filter(F.col("vec_id").isNotNull() & has_no_nulls).distinct()
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        vectors = _to_matrix(
            pa.chunked_array([*block["weights"].chunks, *shard["weights"].chunks])
        )
        queries, shard_vectors = np.split(vectors, [block.num_rows])
        index = ShardIndex(shard["vec_id"].to_numpy(), shard_vectors)
        for query_id, query in zip(block["vec_id"].to_numpy(), queries, strict=True):
            ids, scores = index.search(query_id, query, k)
            hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
