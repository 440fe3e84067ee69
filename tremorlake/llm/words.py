"""Vectorized tokenization of text batches into word byte offsets and hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import (
    as_binary_array,
    as_list_array,
    splitmix64,
    concat_ranges,
    sum_lists,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


class Words(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`. The first `counts[0]` words belong to the first text, and so on."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split each text on ASCII whitespace. Consecutive `offsets` delimit the texts in `data`."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word, reading all of its bytes in 8-byte chunks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(words.data) + 1, "<i8", padded, strides=(1,))

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        return splitmix64(
            splitmix64(int64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining
        )

    hashes = hash_chunks(words.starts, words.ends)
    long_word_idx = np.flatnonzero(words.ends - words.starts > 8)
    n_extra_chunks = (words.ends[long_word_idx] - words.starts[long_word_idx] - 1) // 8
    chunk_starts = np.repeat(
        words.starts[long_word_idx], n_extra_chunks
    ) + 8 * concat_ranges(np.ones_like(long_word_idx), n_extra_chunks)
    hashes[long_word_idx] += sum_lists(
        hash_chunks(chunk_starts, np.repeat(words.ends[long_word_idx], n_extra_chunks)),
        n_extra_chunks,
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a hash of each sliding window of `width` hashes, indexed by start position."""
    multiplier = splitmix64(np.array([seed])) | 1
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.int64)
    for offset in range(width):
        windows *= multiplier
        windows += hashes[offset : offset + len(windows)]
    return splitmix64(windows)


def join_words(words: Words, mask: np.ndarray) -> pa.Array:
    """Join the words selected by `mask` with single spaces, returning one binary value per text."""
    words_and_gaps = as_binary_array(
        words.data, np.append(0, np.column_stack([words.starts, words.ends]))
    )
    selected_words = words_and_gaps.take(2 * np.flatnonzero(mask) + 1)
    return pc.binary_join(
        as_list_array(selected_words, sum_lists(mask, words.counts)),
        pa.scalar(b" ", pa.large_binary()),
    )
