"""Hash bucketing for comparing hashes across a corpus without shuffling one row per hash.

A corpus has about one shingle per word, and a row per shingle would cost several times the size of its hash. Instead,
tasks process documents in chunks, and each chunk emits one row per hash bucket, with its entries packed into arrays.
Bucket results come back in the same rows, which are then regrouped by chunk. Hashes are deduplicated per chunk, which
limits skew: a hash found in a third of all documents still adds only one entry per chunk to its bucket.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tremorlake.llm.arrays import as_list_array, split_batches, splitmix64, runs

CHUNK_BYTES = 4 << 20
# Enough buckets for hash partitioning to distribute them evenly across the tasks of a small job.
MIN_BUCKETS = 256

INTS = pa.list_(pa.int32())
LONGS = pa.list_(pa.int64())


def select_texts_with_ids(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as binary, dropping rows with a null id."""
    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("binary").alias("text"),
    )
    return texts.dropna(subset="doc_id")


def estimate_bucket_count(texts: DataFrame) -> int:
    """Return a bucket count that gives each bucket about one chunk's worth of entries, regardless of corpus size."""
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    return max(MIN_BUCKETS, math.ceil(n_bytes / CHUNK_BYTES))


def enumerate_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition's documents into chunks, each with an id that is unique across partitions."""
    return enumerate(
        split_batches(batches, "text", CHUNK_BYTES),
        start=TaskContext.get().partitionId() << 32,
    )


def partition_by_hash(
    chunk_id: int,
    hashes: np.ndarray,
    n_buckets: int,
    entries: Mapping[str, np.ndarray],
    metadata: Mapping[str, np.ndarray | pa.Array],
) -> dict[str, np.ndarray | pa.Array]:
    """Partition a chunk's `entries` by `hashes`, returning `bucket`, `chunk` and the entries as per-bucket arrays.

    One extra row has no entries and carries the `metadata` that the chunk needs when its results are regrouped.
    """
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts, lengths = runs(buckets[order])
    return {
        "bucket": np.append(
            buckets[order[starts]], splitmix64(np.array([chunk_id])) % n_buckets
        ),
        "chunk": np.full(len(starts) + 1, chunk_id),
        **{
            name: as_list_array(values[order], np.append(lengths, 0))
            for name, values in entries.items()
        },
        **{
            name: as_list_array(values, np.append(0 * lengths, len(values)))
            for name, values in metadata.items()
        },
    }
