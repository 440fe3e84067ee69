import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    apply_random_edits,
    generate_words,
    with_extra_columns,
)
from tremorlake.llm.queries import get_default_tokenizer_path
from tremorlake.session import create_local_dataframe

# Dummy key for testing, not a real credential.
FAKE_AWS_KEY = "AKIA" + "Q7ZP2M4XW9RT5KLB"


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n >= 40)) for n in range(120)]
    create_local_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_end_to_end(spark, folder):
    low_quality = [" | ".join(generate_words(70, n)) for n in range(40)]
    high_quality = [
        " ".join([*generate_words(90, n), FAKE_AWS_KEY[:-3] + f"{n:03}"])
        for n in range(40, 240)
    ]
    duplicates = [
        " ".join(apply_random_edits(text.split(), n % 2, n))
        for n, text in enumerate(high_quality[:50])
    ]
    create_documents_df(
        spark, [*low_quality, *high_quality, *duplicates, None, "too short"]
    ).write.parquet(f"{folder}/documents.parquet")
    rows = collect_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "n_chars", "token_ids"
    )
    reference = Tokenizer.from_file(get_default_tokenizer_path())
    doc_ids = [doc_id for doc_id, _, _ in rows]
    assert set(doc_ids) < set(range(40, 240)) and len(set(doc_ids)) < len(
        doc_ids
    ) == pytest.approx(200, rel=0.25)
    for doc_id, n_chars, token_ids in rows:
        text = high_quality[doc_id - 40][: -len(FAKE_AWS_KEY)] + "[SECRET]"
        assert (n_chars, token_ids) == (
            len(text),
            reference.encode(text, add_special_tokens=False).ids,
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    text = " ".join(generate_words(80, 1))
    long_text = " ".join(generate_words(100_000, 2))
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, text, "en", "a", 1)] * 2,
    ]
    rows += [(4, long_text, None, "b", None), (None, text[9:], "en", "a", 1)]
    extra_columns = (
        "row",
        "place",
        "kept",
        "copy_index",
        "shuffle_key",
        "secrets",
        "component_id",
        "quality",
        "a.b",
    )
    documents = with_extra_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA), *extra_columns
    )
    result_df = stage(spark, documents, folder)
    all_ids = [None, 1, 2, 3, 3, 4]
    if name == "source_mixing":
        assert set(collect_rows(result_df)) <= set(collect_rows(documents))
    else:
        expected_ids = {
            "quality_rules": [None, 3, 3, 4],
            "ngram_jaccard_join": [1, 2, 3, 4],
        }
        assert collect_values(result_df, "doc_id") == expected_ids.get(name, all_ids)
    assert result_df.dtypes == documents.dtypes or name == "bpe_encoding"
    assert (
        stage(spark, create_local_dataframe(spark, [], DOCUMENT_SCHEMA), folder).count()
        == 0
    )
