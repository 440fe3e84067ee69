"""Reduce each document's set of word shingles to those shared with other documents.

A shingle unique to one document adds to its set size but never to an intersection, so it needs no ID. Shingles that
occur in exactly the same documents are always counted together, so they merge into one *token* weighted by their count.
The overlap of two documents is then the total weight of their common tokens, and a passage of any length is one token.

Within a chunk, a shingle's *holder* encodes the documents that contain it: the row index for a single document, or
otherwise the bitwise complement of an index into `holdings`, the chunk's posting lists of row indices.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.arrays import (
    as_list_array,
    flatten_bytes,
    flatten_values,
    list_lengths,
    splitmix64,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    runs,
    sum_lists,
)
from tremorlake.llm.buckets import (
    INTS,
    LONGS,
    estimate_bucket_count,
    partition_by_hash,
    select_texts_with_ids,
    enumerate_chunks,
)
from tremorlake.llm.words import hash_windows, hash_words, split_words

_METADATA_FIELDS = {"doc_ids": LONGS, "sizes": LONGS, "holdings": pa.list_(INTS)}
_SHINGLE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "shingles": LONGS,
        "holders": INTS,
        **_METADATA_FIELDS,
    }
)
_TOKEN_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "tokens": LONGS, "holders": INTS, **_METADATA_FIELDS}
)
_SET_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "n_shingles", "n_shared", "min_hash"], pa.int64()),
        "tokens": LONGS,
        "weights": INTS,
    }
)

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_TOKEN_HASH_BITS = 58


def build_shared_token_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, and shared `tokens` with their `weights`, which sum to `n_shared`.

    Tokens are sorted in ascending order, with rare tokens before frequent ones. The probability that two documents have
    the same `min_hash` equals the Jaccard similarity of their shared shingles.
    """
    texts = select_texts_with_ids(documents)
    n_buckets = estimate_bucket_count(texts)
    # Sort so that a retried task produces the same chunks.
    shingles = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _partition_shingles(batches, width, n_buckets),
        from_arrow_schema(_SHINGLE_SCHEMA),
    )
    tokens = shingles.groupBy("bucket").applyInArrow(
        _assign_tokens, from_arrow_schema(_TOKEN_SCHEMA)
    )
    return tokens.groupBy("chunk").applyInArrow(
        _assemble_token_sets, from_arrow_schema(_SET_SCHEMA)
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, row index) pairs as two parallel arrays."""
    data, offsets = flatten_bytes(texts)
    words = split_words(_ASCII_LOWER[data], offsets)
    # Pad non-blank texts shorter than `width` words so that they produce exactly one shingle.
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    row_starts = lengths_to_offsets(padded_lengths)[:-1]
    hashes = np.zeros(padded_lengths.sum(), np.int64)
    hashes[concat_ranges(row_starts, words.counts)] = hash_words(words)
    counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = hash_windows(hashes, width)[concat_ranges(row_starts, counts)]
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    rows = list_parent_indices(counts)[order]
    distinct_idx, _ = runs(shingles, rows)
    return shingles[distinct_idx], rows[distinct_idx]


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk_id, documents in enumerate_chunks(batches):
        shingles, rows = _distinct_shingles(documents["text"], width)
        starts, n_rows = runs(shingles)
        holders = rows[starts]
        shared_idx = np.flatnonzero(n_rows > 1)
        _, first_idx, posting_ids = np.unique(
            sum_lists(splitmix64(rows), n_rows)[shared_idx],
            return_index=True,
            return_inverse=True,
        )
        holders[shared_idx], first_idx = ~posting_ids, shared_idx[first_idx]
        metadata = {
            "doc_ids": documents["doc_id"],
            "sizes": np.bincount(rows, minlength=len(documents)),
            "holdings": as_list_array(
                rows[concat_ranges(starts[first_idx], n_rows[first_idx])],
                n_rows[first_idx],
            ),
        }
        # Sort by holder to improve compression.
        order = np.argsort(holders)
        entries = {"shingles": shingles[starts[order]], "holders": holders[order]}
        yield pa.record_batch(
            partition_by_hash(
                chunk_id, entries["shingles"], n_buckets, entries, metadata
            ),
            _SHINGLE_SCHEMA,
        )


def _assign_tokens(bucket: pa.Table) -> pa.Table:
    """Map each shared shingle to a token: log2 of its holder count (high bits) and a hash of its holders (low bits)."""
    lengths = list_lengths(bucket["shingles"])
    shingles = flatten_values(bucket["shingles"])
    holders = flatten_values(bucket["holders"])
    order = np.argsort(shingles)
    _, n_holders = runs(shingles[order])
    holder_hashes = splitmix64(
        np.repeat(splitmix64(bucket["chunk"].to_numpy()), lengths) + holders
    )
    token_hashes = sum_lists(holder_hashes[order], n_holders) & (
        (1 << _TOKEN_HASH_BITS) - 1
    )
    tokens = np.empty_like(shingles)
    tokens[order] = np.repeat(
        np.log2(n_holders).astype(np.int64) << _TOKEN_HASH_BITS | token_hashes,
        n_holders,
    )
    is_shared = (tokens >> _TOKEN_HASH_BITS > 0) | (holders < 0)
    n_shared = sum_lists(is_shared, lengths)
    columns = {
        "tokens": as_list_array(tokens[is_shared], n_shared),
        "holders": as_list_array(holders[is_shared], n_shared),
    }
    result = pa.table(
        {
            "chunk": bucket["chunk"],
            **columns,
            **{name: bucket[name] for name in _METADATA_FIELDS},
        },
        _TOKEN_SCHEMA,
    )
    return result.filter(n_shared + list_lengths(bucket["doc_ids"]) > 0)


def _assemble_token_sets(chunk: pa.Table) -> pa.Table:
    doc_ids, tokens, holders = (
        flatten_values(chunk[name]) for name in ("doc_ids", "tokens", "holders")
    )
    # Within a chunk, each token has a single holder and appears once per shingle, so its count is its weight.
    tokens, first_idx, weights = np.unique(
        tokens, return_index=True, return_counts=True
    )
    posting_lists = pc.list_flatten(chunk["holdings"])
    all_rows = np.append(np.arange(len(doc_ids)), flatten_values(posting_lists))
    n_rows = np.append(np.ones_like(doc_ids), list_lengths(posting_lists))
    posting_ids = np.where(
        holders[first_idx] < 0, len(doc_ids) + ~holders[first_idx], holders[first_idx]
    )
    rows = all_rows[
        concat_ranges(lengths_to_offsets(n_rows)[posting_ids], n_rows[posting_ids])
    ]
    token_idx = list_parent_indices(n_rows[posting_ids])[
        np.argsort(rows, kind="stable")
    ]
    tokens = tokens[token_idx]
    weights = weights[token_idx]
    counts = np.bincount(rows, minlength=len(doc_ids))
    token_sets = {
        "doc_id": doc_ids,
        "n_shingles": flatten_values(chunk["sizes"]),
        "n_shared": sum_lists(weights, counts),
        "min_hash": _weighted_min_hash(tokens, weights, counts),
        "tokens": as_list_array(tokens, counts),
        "weights": as_list_array(weights, counts),
    }
    return pa.table(token_sets, _SET_SCHEMA)


def _weighted_min_hash(
    tokens: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each set's weighted MinHash: the token with the smallest exponential draw, using weight as the rate."""
    draws = -np.log((splitmix64(tokens).view(np.uint64) + 1.0) / 2.0**64) / weights
    min_hashes = np.zeros(len(counts), np.int64)
    min_hashes[counts > 0] = tokens[
        np.lexsort((draws, list_parent_indices(counts)))[
            lengths_to_offsets(counts)[:-1][counts > 0]
        ]
    ]
    return min_hashes
