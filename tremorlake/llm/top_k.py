"""Exact top-k search by inner product.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each call searches one
shard's ball tree for one block. Shards are searched in batches of increasing size. Each query's current k-th score is
its threshold for the next batch, so later shards prune nodes that cannot beat it and return only better matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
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
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.arrays import flatten_values, list_lengths
from tremorlake.llm.ball_tree import MAX_ID, LOWEST_SCORE, BallTree, TopKCandidates
from tremorlake.llm.frames import Workspace, store
from tremorlake.session import shuffle_partitions

_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
# Each shard batch returns roughly this factor times k rows per query.
_SHARD_BATCH_GROWTH = 16


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the `k` highest-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is quantized to
    floor(`scale` * x), so scores are exact integers regardless of summation order. Ties go to the smaller id. With
    `exclude_self`, a query never matches the candidate with its own id. With fewer than `k` candidates, all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. Empty input gives an empty result.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k and the sizes of shards and blocks must be positive.")
    spark = candidates.sparkSession
    with Workspace() as workspace:
        queries = workspace.store(
            _quantize_vectors(queries, scale).toDF("query_id", "query")
        )
        candidates = workspace.store(_quantize_vectors(candidates, scale))
        n_blocks = max(math.ceil(queries.count() / block_rows), 1)
        n_shards = max(
            math.ceil(candidates.count() / shard_rows),
            spark.sparkContext.defaultParallelism,
        )
        queries = queries.withColumn("block", _hash_partition_id("query_id", n_blocks))
        candidates = candidates.withColumn(
            "shard", _hash_partition_id("vec_id", n_shards)
        )

        top_hits = spark.range(0).selectExpr(
            "id AS query_id", "int(id) AS rank", "id AS vec_id", "id AS score"
        )
        for shard_batch in _iter_shard_batches(n_shards):
            thresholds = top_hits.where(col("rank") == k).selectExpr(
                "query_id", "score AS bar_score", "vec_id AS bar_id"
            )
            batch_queries = queries.join(thresholds, "query_id", "left").withColumn(
                "shard", _explode_range(shard_batch)
            )
            batch_candidates = candidates.where(
                col("shard").between(shard_batch[0], shard_batch[-1])
            )
            hits = _search(
                batch_queries,
                batch_candidates.withColumn("block", _explode_range(range(n_blocks))),
                k,
                exclude_self,
            )
            materialize = store if shard_batch.stop == n_shards else workspace.store
            top_hits = materialize(
                _rank_top_k(top_hits.drop("rank").unionByName(hits), k)
            )
        return top_hits


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    valid_rows = df.where(col("vec_id").isNotNull() & is_finite)
    vector = transform(embedding, lambda x: floor(x * float(scale)))
    return valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _hash_partition_id(column: str, n_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(n_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _iter_shard_batches(n_shards: int) -> Iterator[range]:
    shard_batch = range(1)
    while shard_batch:
        yield shard_batch
        shard_batch = range(
            shard_batch.stop, min(shard_batch.stop * _SHARD_BATCH_GROWTH, n_shards)
        )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search(
    queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    # These partitions are small but compute-heavy, so set an explicit count to stop AQE from coalescing them.
    n_partitions = shuffle_partitions(queries.sparkSession)
    blocks, shards = (
        df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for df in (queries, candidates)
    )
    return blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, exclude_self),
        from_arrow_schema(_HIT_SCHEMA),
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return _HIT_SCHEMA.empty_table()
    query_ids = block["query_id"].to_numpy()
    n_dims = max(
        list_lengths(block["query"]).max(), list_lengths(shard["vector"]).max()
    )
    thresholds = (
        block["bar_score"].fill_null(LOWEST_SCORE).to_numpy(),
        block["bar_id"].fill_null(MAX_ID).to_numpy(),
    )
    top_hits = TopKCandidates(*thresholds, k)
    tree = BallTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims))
    tree.search(
        _to_matrix(block["query"], n_dims),
        top_hits,
        query_ids if exclude_self else None,
    )
    is_hit = top_hits.found
    return pa.table(
        [
            np.repeat(query_ids, is_hit.sum(axis=1)),
            top_hits.ids[is_hit],
            top_hits.scores[is_hit],
        ],
        schema=_HIT_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < list_lengths(vectors)[:, None]] = flatten_values(vectors)
    return matrix
