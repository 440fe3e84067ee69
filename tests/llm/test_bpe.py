import hashlib
import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    physical_plan,
    generate_words,
    with_extra_columns,
)
from tremorlake.llm import queries
from tremorlake.llm.bpe import decode, encode
from tremorlake.llm.bpe_merges import SHORT_WORD_THRESHOLD, MergeTable
from tremorlake.llm.bpe_vocabulary import Vocabulary
from tremorlake.session import create_local_dataframe

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_CHARS = [*" " * 8, *"\n\t\x1c\x85\xa0\u2003\u3000\u0301\0aeAΣİßé日😀1²!'"]
EDGE_CASE_CHARS += ["'s", "'LL", "the", "<|endoftext|>", "<|", "|>"]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name):
    return Vocabulary(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng, (_, reference) = random.Random(0), both(name)
    long_texts = [
        " ".join(generate_words(50_000, 1)),
        "".join(generate_words(2_000, 2)),
        "a" * 5_001,
        "!" * SHORT_WORD_THRESHOLD,
        "<|startoftext|>" * 3,
    ]
    texts = [None, "", " ", "ΟΔΟΣ", "same", "same", *long_texts]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=30)) for _ in range(500)]
    encoded_df = encode(
        with_extra_columns(
            create_documents_df(spark, texts), "token_ids", "n_tokens", "a.b"
        ),
        get_tokenizer_path(name),
    )
    assert encoded_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "a.b",
        "token_ids",
        "n_tokens",
    ]
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (n, ids, len(ids), reference.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(expected_ids)
    ]
    assert (
        collect_rows(
            decode(encoded_df, get_tokenizer_path(name)),
            "doc_id",
            "token_ids",
            "n_tokens",
            "text",
        )
        == expected
    )


def test_packed_byte_level_round_trip_is_lossless(spark):
    texts = ["  Two  spaces\r\n", "naïve 😀\0", ""]
    path = get_tokenizer_path("byte_bpe_50k.json")
    decoded_df = decode(
        encode(create_documents_df(spark, texts), path, packed=True), path
    )
    assert collect_rows(decoded_df, "doc_id", "text") == list(enumerate(texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_invalid_ids_matches_reference_tokenizer(spark, name):
    id_lists = [None, [], [127, 65, 160], [65, 999_999, None, -4, 66]]
    decoded_df = decode(
        create_local_dataframe(
            spark, enumerate(id_lists), "n int, token_ids array<int>"
        ),
        get_tokenizer_path(name),
    )
    valid_ids = [
        [token_id for token_id in ids or [] if token_id is not None and token_id >= 0]
        for ids in id_lists
    ]
    assert collect_rows(decoded_df, "n", "text") == list(
        enumerate(both(name)[1].decode_batch(valid_ids, False))
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(st.text(max_size=60))
def test_encoding_arbitrary_text_matches_reference_tokenizer(name, text):
    vocabulary, reference = both(name)
    assert (
        vocabulary.encode([text])[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("length", [5, SHORT_WORD_THRESHOLD + 1])
def test_equal_rank_pairs_merge_left_to_right(length):
    tokens, counts = MergeTable({(0, 0): (0, 1)}).apply(
        np.zeros(length, int), np.array([length])
    )
    assert tokens.tolist() == [1] * (length // 2) + [0] and counts.tolist() == [
        len(tokens)
    ]


def test_empty_input_round_trips_without_shuffle(spark):
    decoded_df = decode(
        encode(
            create_local_dataframe(spark, [], DOCUMENT_SCHEMA),
            get_tokenizer_path(TOKENIZER_FILES[0]),
        ),
        get_tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert collect_rows(decoded_df) == [] and "Exchange" not in physical_plan(
        decoded_df
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(get_tokenizer_path(TOKENIZER_FILES[1])).read_text())
    for section, override in (
        ("model", {"ignore_merges": True}),
        ("pre_tokenizer", {"use_regex": False}),
    ):
        (tmp_path / "changed.json").write_text(
            json.dumps({**config, section: config[section] | override})
        )
        with pytest.raises(ValueError):
            Vocabulary(str(tmp_path / "changed.json"))


def test_query_digests_match_reference_tokenizer(spark, data_dir):
    _, reference = both(TOKENIZER_FILES[0])
    doc_ids, texts = zip(
        *collect_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    encodings = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = []
    for doc_id, encoding in zip(doc_ids, encodings):
        payloads = (
            np.array(encoding.ids, "<u4").tobytes(),
            reference.decode(encoding.ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(encoding.ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_rows(queries.bpe_round_trip(spark, data_dir)) == expected
