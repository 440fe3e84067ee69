import random
from collections import Counter

import numpy as np

from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_no_python_in_plan,
    create_documents_df,
    physical_plan,
    generate_words,
    with_extra_columns,
    tokenize_words,
)
from tremorlake.llm import queries
from tremorlake.llm.decision_lists import Condition, learn_rules
from tremorlake.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tremorlake.session import create_local_dataframe

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def compute_expected_stats(doc_id, text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_python_reference(spark):
    half_repeated = generate_words(15, 1) * 2 + generate_words(30, 2)
    texts = [
        None,
        "",
        " \n\n \n",
        "a",
        "a a",
        "a a a a",
        "😀 é\xa0#<\r\nx\r\nx\n\n\nx\n x",
        "A b c a b c",
    ]
    texts += map(
        " ".join,
        [
            generate_words(49, 3),
            generate_words(50, 3),
            half_repeated,
            half_repeated[:-1],
            generate_words(60_000, 4, 60),
        ],
    )
    evaluated_df = evaluate_quality(
        with_extra_columns(create_documents_df(spark, texts), "n_words", "KEPT", "a.b"),
        [],
    )
    assert collect_rows(evaluated_df, *COLUMNS) == [
        compute_expected_stats(*row) for row in enumerate(texts)
    ]
    assert (
        collect_values(evaluated_df.filter("kept = base_failed"), "doc_id") == []
        and "a.b" in evaluated_df.columns
    )


def test_reports_first_matching_rule_and_evaluates_in_single_scan(spark):
    short_numeric_rule = Condition("digit_share", True, 0.5), Condition(
        "n_words", False, 60
    )
    rules = [short_numeric_rule, (Condition("digit_share", True, 0.1),)]
    texts = [
        "1",
        " ".join(map(str, range(60))),
        " ".join(map(str, range(61))),
        " ".join(generate_words(60, 1)),
    ]
    documents = create_local_dataframe(
        spark,
        [*enumerate(texts), (3, texts[3]), (None, None)],
        "doc_id bigint, text string",
    )
    reasons = [
        (None, "base"),
        (0, "base"),
        (1, "digit_share > 0.5 AND n_words <= 60"),
        (2, "digit_share > 0.1"),
    ]
    assert collect_rows(
        evaluate_quality(documents, rules), "doc_id", "rejected_by"
    ) == [*reasons, (3, None), (3, None)]
    assert collect_rows(filter_by_quality(documents, rules)) == [(3, texts[3])] * 2
    filtered_df = evaluate_quality(
        spark.range(9).selectExpr("string(id) AS text"), rules
    ).filter("kept")
    assert_no_python_in_plan(filtered_df)
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count("regexp_extract_all") == 1
    )


def test_learns_conjunctions_from_noisy_labels_and_no_rules_from_pure_noise():
    rng = np.random.default_rng(0)
    rows = np.rec.fromarrays(rng.random((3, 6_000)), names="a,b,c")
    true_labels = (rows["a"] > 0.8) | (rows["b"] <= 0.3) & (rows["c"] > 0.6)
    rules = learn_rules(
        rows[:4_000], (true_labels ^ (rng.random(6_000) < 0.05))[:4_000]
    )
    predicted = np.any(
        [
            np.all([condition.holds(rows) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert len(rules) <= 4 and (predicted == true_labels)[4_000:].mean() > 0.98
    assert learn_rules(rows, rng.random(6_000) < 0.2) == []


def test_learned_rules_generalize_to_held_out_documents(spark):
    formatters = [" ".join] * 4 + [" | ".join, lambda words: " ".join(words).upper()]
    styles = random.Random(0).choices(range(6), k=600)
    documents = create_documents_df(
        spark,
        [
            formatters[style](generate_words(50 + n % 90, n))
            for n, style in enumerate(styles)
        ],
    )
    labels = [
        (n, int((style < 4) != (n % 40 == 0))) for n, style in enumerate(styles[:300])
    ]
    labels = with_extra_columns(
        create_local_dataframe(
            spark,
            [*labels, labels[1], (None, 0), (301, None), (9_999, 0)],
            LABEL_SCHEMA,
        ),
        "text",
    )
    rules = learn_quality_rules(
        with_extra_columns(documents, "quality", "counts"), labels
    )
    accepted_ids = collect_values(
        filter_by_quality(documents.filter("doc_id >= 300"), rules), "doc_id"
    )
    assert accepted_ids == [n for n in range(300, 600) if styles[n] < 4]


def test_empty_input_returns_no_rules_and_no_rows(spark):
    documents = create_local_dataframe(spark, [], DOCUMENT_SCHEMA)
    assert (
        learn_quality_rules(documents, create_local_dataframe(spark, [], LABEL_SCHEMA))
        == []
    )
    assert collect_rows(evaluate_quality(documents, [])) == []


def test_query_matches_expected_statistics_and_labels(spark, data_dir):
    evaluated_df = queries.quality_rules(spark, data_dir)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert collect_rows(evaluated_df, *COLUMNS) == [
        compute_expected_stats(*row)
        for row in collect_rows(documents, "doc_id", "text")
    ]
    labelled_df = evaluated_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
