"""Group similar token sets, build each group's token union, and match queries against group members."""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import (
    as_list_array,
    as_single_list_array,
    split_batches,
    flatten_values,
    list_lengths,
    lengths_to_offsets,
    list_parent_indices,
    runs,
    sum_lists,
)
from tremorlake.llm.buckets import INTS, LONGS

# `members` index into `tokens`, the group's union. `leading_sets` is an inverted index of prefix tokens (`leading_tokens`).
GROUP_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["group_id", "clique"], pa.int64()),
        **dict.fromkeys(
            ["tokens", "weights", "set_ids", "sizes", "copies", "leading_tokens"], LONGS
        ),
        "members": pa.list_(INTS),
        "leading_sets": pa.list_(LONGS),
    }
)
# A linked set, a representative of its connected component, and the number of documents it links to directly.
LINK_SCHEMA = pa.schema(
    dict.fromkeys(["set_id", "connected_to", "n_links"], pa.int64())
)

_MAX_GROUP_CELLS = 1 << 18
_COLUMN_BLOCK_SIZE = 2048
_NO_LABEL = np.iinfo(np.int64).max


def build_groups(
    batches: Iterable[pa.RecordBatch], group_size: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield one row per group of at most `group_size` consecutive sets with the same `clique`, which may be null."""
    for chunk in split_batches(batches, "tokens", _MAX_GROUP_CELLS):
        for clique_sets in map(
            chunk.slice, *runs(chunk["clique"].fill_null(_NO_LABEL).to_numpy())
        ):
            for start in range(0, len(clique_sets), group_size):
                yield _group(clique_sets.slice(start, group_size), threshold)


def find_group_links(
    queries: pa.Table, group: pa.Table, threshold: Fraction
) -> pa.Table:
    """Link queries to group members by Jaccard similarity, returning component labels and counts instead of pairs."""
    union = flatten_values(group["tokens"])
    weights = flatten_values(group["weights"])
    query_ids = queries["set_id"].to_numpy()
    query_sizes = queries["n_shingles"].to_numpy()
    tokens = flatten_values(queries["tokens"])
    counts = list_lengths(queries["tokens"])
    columns = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
    in_union = union[columns] == tokens
    # A query's overlap with the union is an upper bound on its overlap with any member.
    upper_bounds = sum_lists(weights[columns] * in_union, counts)
    is_candidate = (
        upper_bounds * threshold.denominator >= query_sizes * threshold.numerator
    )
    if not is_candidate.any():
        return LINK_SCHEMA.empty_table()

    token_mask = in_union & np.repeat(is_candidate, counts)
    members = pc.list_flatten(group["members"])
    member_ids = flatten_values(group["set_ids"])
    query_coords = list_parent_indices(counts)[token_mask], columns[token_mask]
    member_coords = list_parent_indices(list_lengths(members)), flatten_values(members)
    overlaps = _compute_weighted_overlaps(
        query_coords, member_coords, weights, (len(queries), len(members))
    )
    union_sizes = query_sizes[:, None] + flatten_values(group["sizes"]) - overlaps
    links = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    # Pairs within this group are compared in both directions, so keep only one to avoid double counting.
    links &= ~np.isin(query_ids, member_ids)[:, None] | (
        query_ids[:, None] < member_ids
    )
    n_links = np.append(
        links @ flatten_values(group["copies"]), queries["copies"].to_numpy() @ links
    )
    result_columns = [
        np.append(query_ids, member_ids),
        _find_component_labels(links, member_ids),
        n_links,
    ]
    return pa.table(result_columns, schema=LINK_SCHEMA).filter(n_links > 0)


def _group(sets: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    tokens = flatten_values(sets["tokens"])
    weights = flatten_values(sets["weights"])
    counts = list_lengths(sets["tokens"])
    set_ids = sets["set_id"].to_numpy()
    sizes = sets["n_shingles"].to_numpy()
    set_indices = list_parent_indices(counts)
    union, first_indices, columns = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    # Prefix filtering: a token is in the prefix if it and all later tokens have enough weight to reach the threshold.
    # The first token that two linked sets share is always in both prefixes.
    cumulative_weights = lengths_to_offsets(weights)
    suffix_weights = (
        cumulative_weights[lengths_to_offsets(counts)[1:]][set_indices]
        - cumulative_weights[:-1]
    )
    prefix_indices = np.flatnonzero(
        suffix_weights * threshold.denominator
        >= sizes[set_indices] * threshold.numerator
    )
    prefix_indices = prefix_indices[np.argsort(tokens[prefix_indices], kind="stable")]
    starts, n_sets = runs(tokens[prefix_indices])
    list_columns = {
        "tokens": union,
        "weights": weights[first_indices],
        "set_ids": set_ids,
        "sizes": sizes,
        "copies": sets["copies"],
        "leading_tokens": tokens[prefix_indices[starts]],
        "members": as_list_array(columns, counts),
        "leading_sets": as_list_array(set_ids[set_indices[prefix_indices]], n_sets),
    }
    id_columns = {"group_id": set_ids[:1], "clique": sets["clique"][:1]}
    return pa.record_batch(
        {
            **id_columns,
            **{name: as_single_list_array(list_columns[name]) for name in list_columns},
        },
        GROUP_SCHEMA,
    )


def _compute_weighted_overlaps(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    weights: np.ndarray,
    shape: tuple,
) -> np.ndarray:
    """Sum the weights of shared columns for each pair of left and right rows, given sparse (rows, columns) indices."""
    used_columns = np.unique(left[1])
    overlaps = np.zeros(shape)
    for start in range(0, len(used_columns), _COLUMN_BLOCK_SIZE):
        block = used_columns[start : start + _COLUMN_BLOCK_SIZE]
        # Map columns outside this block to a trailing zero-weight column.
        column_map = np.full(len(weights), len(block))
        column_map[block] = np.arange(len(block))
        matrices = [np.zeros((n_rows, len(block) + 1)) for n_rows in shape]
        for matrix, (rows, columns) in zip(matrices, (left, right)):
            matrix[rows, column_map[columns]] = 1
        overlaps += (matrices[0] * np.append(weights[block], 0)) @ matrices[1].T
    return overlaps.astype(np.int64)


def _find_component_labels(links: np.ndarray, member_ids: np.ndarray) -> np.ndarray:
    """Label each query, then each member, with the smallest member id in its connected component."""
    member_labels = member_ids
    while True:
        query_labels = np.where(links, member_labels, _NO_LABEL).min(axis=1)
        new_labels = np.minimum(
            member_labels, np.where(links, query_labels[:, None], _NO_LABEL).min(axis=0)
        )
        if np.array_equal(new_labels, member_labels):
            return np.append(query_labels, member_labels)
        member_labels = new_labels
