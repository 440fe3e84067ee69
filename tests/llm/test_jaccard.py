import itertools
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    apply_random_edits,
    generate_words,
    with_extra_columns,
    tokenize_words,
)
from tremorlake.llm import jaccard, queries
from tremorlake.llm.jaccard import drop_near_duplicates, jaccard_join
from tremorlake.llm.token_groups import build_groups, find_group_links
from tremorlake.session import create_local_dataframe


def brute_force_jaccard_join(rows, width=5, threshold_pct=75):
    inverted_index, sizes = defaultdict(list), {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in tokenize_words(text)]
        shingles = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    links = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (sizes[a] + sizes[b] - n)
    ]
    components = {doc_id: {doc_id} for doc_id in sizes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    n_links = Counter(itertools.chain(*links))
    return sorted(
        (doc_id, sizes[doc_id], min(components[doc_id]), n_links[doc_id])
        for doc_id in sizes
    )


def make_sample_texts():
    base = generate_words(120, 1)
    passage = generate_words(60, 2)
    long_doc = generate_words(30_000, 3)
    edit_chain = list(
        itertools.accumulate(
            range(30),
            lambda words, seed: apply_random_edits(words, 2, seed),
            initial=generate_words(100, 4),
        )
    )
    word_lists = [
        *(apply_random_edits(base, seed % 7, seed) for seed in range(90)),
        *([*passage, *generate_words(seed % 14, 100 + seed)] for seed in range(50)),
        *([*passage, *generate_words(80, 200 + seed // 2)] for seed in range(20)),
        *edit_chain,
        long_doc,
        apply_random_edits(long_doc, 300, 5),
        *(generate_words(12, seed, vocabulary=2) for seed in range(60)),
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É b",
        "é b",
        "a\xa0b",
        "a b",
        "a\0",
        "a",
    ]
    return [*map(" ".join, word_lists), *edge_cases, "x " * 9, "X " * 5, "x " * 4]


@pytest.mark.parametrize("width, percent, group_size", [(5, 75, 8), (2, 50, 512)])
def test_join_matches_brute_force(spark, monkeypatch, width, percent, group_size):
    monkeypatch.setattr("tremorlake.llm.buckets.CHUNK_BYTES", 10_000)
    texts = make_sample_texts()
    documents = with_extra_columns(
        create_documents_df(spark, texts), "tokens", "component_id", "chunk"
    )
    joined_df = jaccard_join(documents, width, percent / 100, group_size)
    assert collect_rows(joined_df) == brute_force_jaccard_join(
        enumerate(texts), width, percent
    )


def test_counts_links_once_within_between_and_outside_cliques(spark):
    base = generate_words(200, 1)
    # Consecutive originals are near the similarity threshold, so only some of their edited copies are linked.
    originals = [
        [*base[shift:], *generate_words(200, 2)[:shift]] for shift in range(0, 200, 22)
    ]
    copies = [
        apply_random_edits(words, seed % 6, seed + 40 * i)
        for i, words in enumerate(originals)
        for seed in range(40)
    ]
    texts = [*map(" ".join, copies), *map(" ".join, copies[::7])]
    assert collect_rows(
        jaccard_join(create_documents_df(spark, texts), group_size=6)
    ) == brute_force_jaccard_join(enumerate(texts))


def test_large_near_duplicate_cluster_needs_no_group_probes(spark, monkeypatch):
    original = generate_words(300, 1)
    probe_counts = []
    open_groups = jaccard._open_groups
    texts = [" ".join(apply_random_edits(original, 2, seed)) for seed in range(2000)]

    def spy_open_groups(probes, *args):
        probe_counts.append(probes.count())
        return open_groups(probes, *args)

    monkeypatch.setattr(jaccard, "_open_groups", spy_open_groups)
    joined_df = jaccard_join(create_documents_df(spark, texts), group_size=16)
    assert collect_rows(joined_df.groupBy("component_id", "n_links").count()) == [
        (0, 1999, 2000)
    ] and probe_counts == [0]


def test_threshold_is_inclusive_and_duplicate_rows_are_linked(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f"),
        (7, "p q"),
        (7, "p q"),
        (None, "p q"),
    ]
    joined_df = jaccard_join(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )
    assert collect_rows(joined_df) == [
        (1, 3, 1, 1),
        (2, 4, 1, 1),
        (3, 2, 3, 0),
        (7, 1, 7, 1),
        (7, 1, 7, 1),
    ]


def test_dedup_keeps_one_document_per_cluster_and_preserves_schema(spark):
    text = " ".join(generate_words(80, 1))
    documents = with_extra_columns(
        create_documents_df(spark, [None, text, text + " more", None, "other"]),
        "row",
        "place",
        "a.b",
    )
    deduplicated_df = drop_near_duplicates(documents.union(documents))
    assert deduplicated_df.dtypes == documents.dtypes and collect_values(
        deduplicated_df, "doc_id"
    ) == [0, 1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(jaccard_join(create_local_dataframe(spark, [], DOCUMENT_SCHEMA)))
        == []
    )


def test_group_stores_token_union_and_prunes_low_overlap_probes():
    def make_sets_table(*rows):
        columns = "set_id", "n_shingles", "copies", "tokens", "weights"
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
        return table.append_column("clique", pa.nulls(len(rows), pa.int64()))

    threshold = Fraction(3, 4)
    members = make_sets_table(
        (1, 10, 1, [5, 7, 9], [2, 4, 4]), (2, 10, 3, [6, 7, 9], [1, 4, 4])
    )
    group = pa.Table.from_batches(build_groups(members.to_batches(), 8, threshold))
    assert group["tokens"].to_pylist() == [[5, 6, 7, 9]] and group[
        "leading_tokens"
    ].to_pylist() == [[5, 6, 7]]
    assert (
        len(
            find_group_links(
                make_sets_table((3, 10, 1, [5, 7, 8], [2, 4, 4])), group, threshold
            )
        )
        == 0
    )
    links = find_group_links(
        make_sets_table((3, 9, 1, [6, 7, 9], [1, 4, 4])), group, threshold
    )
    assert links.to_pydict() == {
        "set_id": [3, 2],
        "connected_to": [2, 2],
        "n_links": [3, 1],
    }


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_rows(
        queries.ngram_jaccard_join(spark, data_dir)
    ) == brute_force_jaccard_join(rows)
