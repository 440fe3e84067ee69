import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, sort_rows, collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    apply_random_edits,
    generate_words,
    with_extra_columns,
    tokenize_words,
)
from tremorlake.llm import queries, queries_sql
from tremorlake.llm.arrays import flatten_bytes, splitmix64, runs
from tremorlake.llm.recompression import find_anchors
from tremorlake.llm.substrings import remove_repeated_passages
from tremorlake.llm.words import hash_words, split_words
from tremorlake.session import create_local_dataframe

COLUMNS = "doc_id", "n_words", "n_removed", "kept_text"


def brute_force_substring_dedup(rows, width):
    rows, first_doc_ids, result = (
        sorted((doc_id, tokenize_words(text)) for doc_id, text in rows),
        {},
        [],
    )
    for doc_id, words in rows:
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_doc_ids.setdefault(tuple(words[i : i + width]), doc_id) < doc_id
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        result.append(
            (doc_id, len(words), len(removed_indices), " ".join(remaining_words))
        )
    return sort_rows(result)


@pytest.mark.parametrize("width", [13, 2, 50])
def test_substring_dedup_matches_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr("tremorlake.llm.buckets.CHUNK_BYTES", 3_000)
    passage = generate_words(70, 1)
    long_doc = generate_words(40_000, 2)
    word_lists = [
        *(
            [
                *generate_words(n % 9, 10 + n),
                *passage[n : n + 10 + n % 6],
                *generate_words(5, 90 + n),
            ]
            for n in range(50)
        ),
        *([*generate_words(30, 200 + seed), *passage] for seed in range(5)),
        *(generate_words(150, seed, vocabulary=2) for seed in range(30)),
        *(["x"] * n + ["y"] * (n % 8) for n in (12, 7, 13, 14, 300, 9, 70)),
        *(["ab", "cd"] * n for n in (6, 7, 40, 30)),
        generate_words(20, 3) * 3,
        long_doc,
        apply_random_edits(long_doc, 2_000, 4),
    ]
    texts = [
        None,
        "",
        " \n",
        "Case " * 20,
        "case " * 20,
        "\t".join(passage),
        "é\xa0ü 😀",
        *map(" ".join, word_lists),
    ]
    documents = with_extra_columns(
        create_documents_df(spark, texts), "chunk", "kept_text", "marks"
    )
    assert collect_rows(
        remove_repeated_passages(documents, width), *COLUMNS
    ) == brute_force_substring_dedup(enumerate(texts), width)


def test_spans_use_word_offsets_and_ignore_matches_with_same_doc_id(spark):
    rows = [
        (5, "x a b c y z a b c d"),
        (-1, "a b c d"),
        (-1, "a b c d"),
        (None, "y z a"),
    ]
    deduplicated_df = remove_repeated_passages(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"), width=3
    )
    actual = sorted(
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_text)
        for row in deduplicated_df.collect()
    )
    assert actual == [
        (-1, [], "a b c d"),
        (-1, [], "a b c d"),
        (5, [(1, 4), (6, 10)], "x y z"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            remove_repeated_passages(
                create_local_dataframe(spark, [], DOCUMENT_SCHEMA)
            ),
            *COLUMNS,
        )
        == []
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=8, max_size=300), st.integers(1, 8))
def test_identical_windows_share_anchor_regardless_of_context(words, min_words):
    starts, seen = np.arange(len(words) - 7), {}
    for start, anchor, pos in zip(
        starts, *find_anchors(splitmix64(np.array(words)), starts, 8, min_words)
    ):
        assert 0 <= pos - start <= 8 - min_words
        assert seen.setdefault(
            tuple(words[start : start + 8]), (anchor, pos - start)
        ) == (anchor, pos - start)


def test_anchor_count_is_about_half_of_window_count():
    starts = np.arange(10_000)
    distinct, _ = runs(*find_anchors(splitmix64(np.arange(10_012)), starts, 13, 4))
    assert len(distinct) == pytest.approx(0.5 * len(starts), rel=0.1)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=40), max_size=8))
def test_word_hashes_are_consistent_and_collision_free(texts):
    tokenized = split_words(*flatten_bytes(pa.array(texts, pa.string())))
    words = [word for text in texts for word in tokenize_words(text)]
    hashes = hash_words(tokenized).tolist()
    assert tokenized.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.substring_dedup(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.SUBSTRING_DEDUP, data_dir)
