"""BPE encoding and decoding of full texts, matching the output of the `tokenizers` library.

Neither operation needs a shuffle. Texts are split at spaces into fragments that encode independently, and each task
caches its encoded fragments. The vocabulary is serialized with the tasks, so executors do not need the tokenizer file.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tremorlake.functions.values import as_column
from tremorlake.llm.arrays import (
    as_binary_array,
    as_list_array,
    split_batches,
    flatten_bytes,
    list_lengths,
    lengths_to_offsets,
    sum_lists,
)
from tremorlake.llm.bpe_vocabulary import Vocabulary

BatchTransform = Callable[[pa.Array], list[pa.Array]]

_CHUNK_SIZE = 4 << 20
_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 120
_PACKED_ID = np.dtype("<u4")

# The leading UTF-8 bytes of all Unicode whitespace characters.
_MAY_START_WHITE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def encode(
    documents: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, without adding special tokens, truncating or padding.

    The ids are an integer array or, if `packed`, a binary of little-endian unsigned 32-bit integers (the training
    shard format). Null or empty text yields no tokens; special tokens that appear in the text map to their ids. Texts
    and words may have any length. Every row is encoded, including duplicates, and empty input gives empty output.
    Other columns pass through, nulls included, unless their name collides with an output column.
    """
    vocabulary = Vocabulary(tokenizer_path)
    passthrough_cols = documents.drop("text", "token_ids", "n_tokens").columns

    def make_encoder() -> BatchTransform:
        encoder = _CachingEncoder(vocabulary)

        def encode_texts(texts: pa.Array) -> list[pa.Array]:
            encoded = encoder.encode(texts)
            ids, counts = _unpack_token_ids(encoded)
            return [
                (
                    encoded.cast(pa.binary())
                    if packed
                    else as_list_array(ids.astype(np.int32), counts)
                ),
                pa.array(counts),
            ]

        return encode_texts

    derived_ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return _with_derived_columns(
        documents,
        passthrough_cols,
        col("text").cast("binary"),
        make_encoder,
        derived_ddl,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed or unpacked `token_ids` into a `text` column, replacing any existing column of that name.

    Special tokens are included. With a byte-level decoder in the tokenizer file, invalid UTF-8 becomes U+FFFD; without
    a decoder, the tokens are joined by spaces. Null and unknown ids are skipped, and a null list gives an empty string.
    """
    vocabulary = Vocabulary(tokenizer_path)

    def make_decoder() -> BatchTransform:
        return lambda token_ids: [_decode(vocabulary, *_unpack_token_ids(token_ids))]

    return _with_derived_columns(
        encoded_df,
        encoded_df.drop("text").columns,
        col("token_ids"),
        make_decoder,
        "text string",
    )


def _with_derived_columns(
    df: DataFrame,
    passthrough_cols: list[str],
    source: Column,
    make_transform: Callable[[], BatchTransform],
    derived_ddl: str,
) -> DataFrame:
    """Return `passthrough_cols` plus the columns derived from `source`. Each task creates its own transform."""
    input_df = df.select(
        *[
            as_column(name).alias(f"kept_{i}")
            for i, name in enumerate(passthrough_cols)
        ],
        source.alias("source"),
    )
    schema = StructType(
        [*input_df.drop("source").schema, *StructType.fromDDL(derived_ddl)]
    )
    names = schema.names

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = make_transform()
        for chunk in split_batches(batches, "source", _CHUNK_SIZE):
            yield pa.record_batch(
                [*chunk.columns[:-1], *transform(chunk["source"])], names
            )

    return input_df.mapInArrow(transform_batches, schema).toDF(
        *passthrough_cols, *names[len(passthrough_cols) :]
    )


class _CachingEncoder:
    """Encoder that caches packed token ids per fragment and clears the cache when it exceeds the memory limit."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        data, offsets = flatten_bytes(texts)
        # Start each fragment at the last space before a word, since its first token may include that space.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & ~_MAY_START_WHITE_SPACE[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = as_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(fragments.dictionary.to_numpy(zero_copy_only=False)).take(
            fragments.indices
        )
        return pc.binary_join(
            as_list_array(ids, np.diff(boundaries.searchsorted(offsets))),
            pa.scalar(b"", pa.large_binary()),
        )

    def _look_up(self, fragments: np.ndarray) -> pa.LargeBinaryArray:
        if self._n_bytes > _CACHE_BYTES:
            self._known, self._n_bytes = {}, 0
        misses = [fragment for fragment in fragments if fragment not in self._known]
        ids, counts = self._vocabulary.encode(
            [fragment.decode(errors="replace") for fragment in misses]
        )
        packed = ids.astype(_PACKED_ID).tobytes()
        offsets = (lengths_to_offsets(counts) * _PACKED_ID.itemsize).tolist()
        self._known.update(
            zip(
                misses,
                (packed[start:end] for start, end in itertools.pairwise(offsets)),
            )
        )
        self._n_bytes += (
            sum(map(len, misses)) + len(packed) + _BYTES_PER_CACHE_ENTRY * len(misses)
        )
        return pa.array(
            [self._known[fragment] for fragment in fragments], pa.large_binary()
        )


def _unpack_token_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(token_ids.type):
        return np.asarray(token_ids.flatten().fill_null(-1)), list_lengths(token_ids)
    data, offsets = flatten_bytes(token_ids)
    return data.view(_PACKED_ID), np.diff(offsets) // _PACKED_ID.itemsize


def _decode(
    vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray
) -> pa.StringArray:
    token_bytes = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    )
    valid_tokens = as_list_array(
        token_bytes.drop_null(), sum_lists(np.asarray(token_bytes.is_valid()), counts)
    )
    texts = pc.binary_join(
        valid_tokens,
        pa.scalar(b"" if vocabulary.decodes_to_bytes else b" ", pa.large_binary()),
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
