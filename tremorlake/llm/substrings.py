"""Cross-document substring deduplication using recompression.

The corpus is materialized once as compressed chunks and processed in three Spark passes:

1. Recompression assigns each word window an anchor: high-level symbols shared by all identical windows. There are
   about half as many anchors as windows, and shuffling them finds those that also occur in another document.
2. Only windows around shared anchors are verified, using a full-window fingerprint and its minimum `doc_id`.
3. Words covered by a window that occurs in an earlier document are removed.

A *mark* is the position of a window's first word in its chunk. Each chunk emits one lookup per hash, at its first mark.
The other marks are sent as `followers` in the chunk's metadata, and each inherits the match result of its leader mark.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.arrays import (
    as_list_array,
    as_single_list_array,
    flatten_bytes,
    flatten_values,
    list_lengths,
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
from tremorlake.llm.frames import Workspace, store
from tremorlake.llm.recompression import find_anchors
from tremorlake.llm.words import (
    Words,
    hash_windows,
    hash_words,
    join_words,
    split_words,
)

_CHUNK_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "doc_ids": LONGS, "offsets": LONGS, "compressed": pa.binary()}
)
_MATCH_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "marks": INTS, "followers": INTS, "leaders": INTS}
)
_ANCHOR_SCHEMA = pa.schema([("bucket", pa.int64()), *_MATCH_SCHEMA, ("hashes", LONGS)])
_WINDOW_SCHEMA = pa.schema([*_ANCHOR_SCHEMA, ("doc_ids", LONGS)])
_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "n_words", "n_removed"], pa.int64()),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.binary(),
    }
)

# Sentinel leader for a follower whose match is already confirmed within its own chunk.
_RESOLVED = -1
# Shorter anchors reduce the anchor count but produce more false positives. This does not affect the result.
_ANCHOR_WORDS = 4


def remove_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """Remove every word covered by a `width`-word window that also occurs in a document with a smaller `doc_id`.

    Returns one row per row of `documents`: `doc_id`, `n_words`, `n_removed`, `removed_spans` (zero-based, end-exclusive
    word ranges) and `kept_text` (the remaining words, joined by single spaces).

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and texts may have any length. Duplicates within a document or between rows with the same id are kept. Null
    or blank text has no words. Rows with a null `doc_id` are dropped, other columns are ignored, and empty input gives
    an empty result. Windows match if they share a 64-bit fingerprint and a bucket derived from a second fingerprint.
    """
    if width < 1:
        raise ValueError("The width must be positive.")
    texts = select_texts_with_ids(documents)
    n_buckets = estimate_bucket_count(texts)
    chunks = store(texts.mapInArrow(_pack_chunks, from_arrow_schema(_CHUNK_SCHEMA)))

    def find_matches(
        lookups: DataFrame, predicate: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        by_bucket = lookups.groupBy("bucket")
        return by_bucket.applyInArrow(
            lambda bucket: _emit_matches(bucket, predicate(bucket)),
            from_arrow_schema(_MATCH_SCHEMA),
        )

    def apply_per_chunk(
        matches: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        return (
            chunks.groupBy("chunk")
            .cogroup(matches.groupBy("chunk"))
            .applyInArrow(func, from_arrow_schema(schema))
        )

    with Workspace() as workspace:
        anchors = chunks.mapInArrow(
            lambda batches: _partition_anchors(batches, width, n_buckets),
            from_arrow_schema(_ANCHOR_SCHEMA),
        )
        shared_anchors = workspace.store(find_matches(anchors, _occurs_in_other_chunk))
        windows = apply_per_chunk(
            shared_anchors,
            lambda chunk, matches: _partition_windows(chunk, matches, width, n_buckets),
            _WINDOW_SCHEMA,
        )
        duplicates = store(find_matches(windows, _occurs_in_earlier_document))
    result = apply_per_chunk(
        duplicates,
        lambda chunk, matches: _remove_matched_words(chunk, matches, width),
        _RESULT_SCHEMA,
    )
    return result.withColumn("kept_text", col("kept_text").cast("string"))


def _pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk_id, documents in enumerate_chunks(batches):
        documents = documents.sort_by("doc_id")
        data, offsets = flatten_bytes(documents["text"])
        compressed = pa.compress(data, "zstd", asbytes=True)
        yield pa.record_batch(
            [
                [chunk_id],
                as_single_list_array(documents["doc_id"]),
                as_single_list_array(offsets),
                [compressed],
            ],
            _CHUNK_SCHEMA,
        )


def _unpack_chunk(chunk: pa.Table | pa.RecordBatch) -> Words:
    offsets = flatten_values(chunk["offsets"])
    data = pa.decompress(chunk["compressed"][0].as_buffer(), int(offsets[-1]), "zstd")
    return split_words(np.frombuffer(data, np.uint8), offsets)


def _enumerate_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's mark and the row index of its document."""
    counts = np.maximum(words.counts - width + 1, 0)
    return concat_ranges(
        lengths_to_offsets(words.counts)[:-1], counts
    ), list_parent_indices(counts)


def _partition_anchors(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        words = _unpack_chunk(chunk)
        marks, rows = _enumerate_windows(words, width)
        hashes, positions = find_anchors(
            hash_words(words), marks, width, min(_ANCHOR_WORDS, width)
        )
        # Represent all windows around the same anchor by the first window's mark.
        first_indices, _ = runs(hashes, positions)
        order = first_indices[np.argsort(hashes[first_indices], kind="stable")]
        hashes = hashes[order]
        marks = marks[order]
        rows = rows[order]
        starts, lengths = runs(hashes)
        settled = np.repeat(rows[starts] != rows[starts + lengths - 1], lengths)
        entries = {"hashes": hashes[starts], "marks": marks[starts]}
        metadata = _build_follower_metadata(marks, starts, lengths, settled)
        yield pa.record_batch(
            partition_by_hash(
                chunk["chunk"][0].as_py(), hashes[starts], n_buckets, entries, metadata
            ),
            _ANCHOR_SCHEMA,
        )


def _partition_windows(
    chunk: pa.Table, matches: pa.Table, width: int, n_buckets: int
) -> pa.Table:
    words = _unpack_chunk(chunk)
    marks, rows = _enumerate_windows(words, width)
    # The coverage length is the maximum number of consecutive windows that can contain one anchor.
    is_candidate = _build_coverage_mask(
        matches, width - min(_ANCHOR_WORDS, width) + 1, len(words.starts)
    )[marks]
    marks = marks[is_candidate]
    doc_ids = flatten_values(chunk["doc_ids"])[rows[is_candidate]]
    hashes = hash_words(words)
    fingerprints = hash_windows(hashes, width)[marks]
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    marks = marks[order]
    doc_ids = doc_ids[order]
    starts, lengths = runs(fingerprints)
    entries = {
        "hashes": fingerprints[starts],
        "marks": marks[starts],
        "doc_ids": doc_ids[starts],
    }
    metadata = _build_follower_metadata(
        marks, starts, lengths, settled=doc_ids > np.repeat(doc_ids[starts], lengths)
    )
    bucket_hashes = hash_windows(hashes, width, seed=1)[marks[starts]]
    return pa.table(
        partition_by_hash(
            chunk["chunk"][0].as_py(), bucket_hashes, n_buckets, entries, metadata
        ),
        _WINDOW_SCHEMA,
    )


def _build_follower_metadata(
    marks: np.ndarray, starts: np.ndarray, lengths: np.ndarray, settled: np.ndarray
) -> dict[str, np.ndarray]:
    leaders = np.where(settled, _RESOLVED, np.repeat(marks[starts], lengths))
    is_follower = leaders != marks
    return {"followers": marks[is_follower], "leaders": leaders[is_follower]}


def _occurs_in_other_chunk(bucket: pa.Table) -> np.ndarray:
    _, hash_indices, counts = np.unique(
        flatten_values(bucket["hashes"]), return_inverse=True, return_counts=True
    )
    return counts[hash_indices] > 1


def _occurs_in_earlier_document(bucket: pa.Table) -> np.ndarray:
    unique_hashes, hash_indices = np.unique(
        flatten_values(bucket["hashes"]), return_inverse=True
    )
    doc_ids = flatten_values(bucket["doc_ids"])
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, hash_indices, doc_ids)
    return doc_ids > min_doc_ids[hash_indices]


def _emit_matches(bucket: pa.Table, is_match: np.ndarray) -> pa.Table:
    """Return the matched marks and follower metadata for each chunk in the bucket."""
    counts = sum_lists(is_match, list_lengths(bucket["marks"]))
    marks = as_list_array(flatten_values(bucket["marks"])[is_match], counts)
    matches = pa.table(
        [bucket["chunk"], marks, bucket["followers"], bucket["leaders"]],
        schema=_MATCH_SCHEMA,
    )
    return matches.filter(counts + list_lengths(bucket["followers"]) > 0)


def _build_coverage_mask(matches: pa.Table, length: int, n_words: int) -> np.ndarray:
    """Return a mask of the chunk's words covered by a `length`-word span starting at a matched mark or follower."""
    marks, followers, leaders = (
        flatten_values(matches[name]) for name in ("marks", "followers", "leaders")
    )
    is_match = np.zeros(n_words + 1, bool)
    is_match[marks] = is_match[_RESOLVED] = True
    is_match[followers] = is_match[leaders]
    prefix_sums = np.cumsum(np.append(np.zeros(length, bool), is_match[:-1]))
    return prefix_sums[length:] > prefix_sums[:-length]


def _remove_matched_words(chunk: pa.Table, matches: pa.Table, width: int) -> pa.Table:
    words = _unpack_chunk(chunk)
    is_removed = _build_coverage_mask(matches, width, len(words.starts))
    rows = list_parent_indices(words.counts)
    starts, lengths = runs(is_removed, rows)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    starts_in_doc = starts - lengths_to_offsets(words.counts)[rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts_in_doc, starts_in_doc + lengths], ["start", "end"]
    )
    result = {
        "doc_id": flatten_values(chunk["doc_ids"]),
        "n_words": words.counts,
        "n_removed": sum_lists(is_removed, words.counts),
        "removed_spans": as_list_array(
            spans, np.bincount(rows[starts], minlength=len(words.counts))
        ),
        "kept_text": join_words(words, ~is_removed),
    }
    return pa.table(result, _RESULT_SCHEMA)
