"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).

Run compression replaces each run of identical symbols with a new symbol. Pair compression partitions the alphabet into
left and right symbols and merges each adjacent left-right pair. Symbol IDs and sides are hashes of the content and the
round, so they are consistent across tasks without a shared dictionary, and no shuffle is needed between rounds.

Identical passages compress identically except near their boundaries, where symbols may merge with the surrounding text.
Dropping the symbols that *could* merge in each round leaves the passage's *interior*, which is context-independent.
"""

import itertools
from typing import NamedTuple

import numpy as np

from tremorlake.llm.arrays import splitmix64, lengths_to_offsets, runs

# Runs are rare in prose, and run compression trims a symbol from both ends of every interior, so each run compression
# round is followed by several pair compression rounds.
_ROUNDS_PER_CYCLE = 8


class RecompressionLevel(NamedTuple):
    """The output of one round. `starts` holds the input offset of each output symbol, followed by the input length.

    For input position `i`, an interior starting there now starts at `first[i]`, and one whose last symbol was there
    now ends at `stop[i]` (exclusive).
    """

    symbols: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def compress_runs(symbols: np.ndarray) -> RecompressionLevel:
    starts, lengths = runs(symbols)
    compressed = symbols[starts]
    long_runs = np.flatnonzero(lengths > 1)
    compressed[long_runs] = splitmix64(
        compressed[long_runs] + splitmix64(lengths[long_runs])
    )
    parents = np.repeat(np.arange(len(starts)), lengths)
    # The first and last runs of a passage may extend beyond its boundaries.
    return RecompressionLevel(
        compressed, np.append(starts, len(symbols)), parents + 1, parents
    )


def compress_pairs(symbols: np.ndarray, seed: int) -> RecompressionLevel:
    is_right = splitmix64(symbols + seed) < 0
    is_start = np.ones(len(symbols), bool)
    is_start[1:] = is_right[:-1] | ~is_right[1:]
    starts = np.flatnonzero(is_start)
    pair_ends = np.flatnonzero(~is_start)
    parents = np.cumsum(is_start) - 1
    compressed = symbols[starts]
    compressed[parents[pair_ends]] = splitmix64(
        splitmix64(symbols[pair_ends - 1]) + symbols[pair_ends]
    )
    # A right symbol at the start of a passage, or a left symbol at its end, may pair with a symbol outside it.
    interior_bounds = parents + is_right
    return RecompressionLevel(
        compressed, np.append(starts, len(symbols)), interior_bounds, interior_bounds
    )


def find_anchors(
    symbols: np.ndarray, window_starts: np.ndarray, width: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word offset of the anchor of each `width`-word window.

    The anchor is the highest-level interior that still spans at least `min_words` words. Identical windows get the same
    hash regardless of position, and adjacent windows usually share an anchor.
    """
    anchor_hashes = np.empty_like(window_starts)
    anchor_offsets = np.empty_like(window_starts)
    word_offsets = np.arange(len(symbols) + 1)
    active = np.arange(len(window_starts))
    first = window_starts
    stop = window_starts + width
    for round_index in itertools.count():
        if not len(active):
            return anchor_hashes, anchor_offsets
        level = (
            compress_pairs(symbols, round_index)
            if round_index % _ROUNDS_PER_CYCLE
            else compress_runs(symbols)
        )
        next_first = level.first[first]
        next_stop = level.stop[stop - 1]
        next_word_offsets = word_offsets[level.starts]
        has_min_words = (
            next_word_offsets[next_stop] - next_word_offsets[next_first] >= min_words
        )
        done = np.flatnonzero(~has_min_words)
        remaining = np.flatnonzero(has_min_words)
        prefix_sums = lengths_to_offsets(symbols)
        anchor_hashes[active[done]] = (
            prefix_sums[stop[done]]
            - prefix_sums[first[done]]
            + splitmix64(symbols[first[done]])
        )
        anchor_offsets[active[done]] = word_offsets[first[done]]
        active = active[remaining]
        first = next_first[remaining]
        stop = next_stop[remaining]
        symbols = level.symbols
        word_offsets = next_word_offsets
