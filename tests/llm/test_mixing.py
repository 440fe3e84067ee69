import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_no_python_in_plan,
    with_extra_columns,
)
from tremorlake.llm import queries
from tremorlake.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    build_poisson_cdf,
    compute_sampling_rates,
    tempered_weights,
)
from tremorlake.session import create_local_dataframe


@pytest.fixture
def corpus(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' WHEN id < 19500 THEN 'spam' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', 9) AS text", f"{source_expr} AS source"
    )


def test_poisson_sampling_follows_source_weights_and_shuffles_rows(corpus):
    mixed_df = mix_sources(
        corpus, fixed_weights({"web": 5, "books": 3, None: 2, "absent": 7}), epochs=2
    )
    assert_no_python_in_plan(mixed_df)
    pdf = mixed_df.toPandas()
    assert Counter(pdf["source"]) == pytest.approx(
        {"web": 20_000, "books": 12_000, None: 8_000}, rel=0.04
    )
    counts = np.bincount(pdf["doc_id"])[:16_000]
    assert [counts.mean(), counts.var(), (counts == 0).mean()] == pytest.approx(
        [1.25, 1.25, math.exp(-1.25)], rel=0.05
    )
    assert (
        pdf["shuffle_key"].is_monotonic_increasing
        and abs(np.corrcoef(pdf["doc_id"], pdf.index)[0, 1]) < 0.03
    )
    assert not pdf.duplicated(["doc_id", "copy_index"]).any()


def test_sample_and_order_depend_on_seed_not_partitioning(corpus):
    def sample_doc_ids(documents, seed):
        return (
            mix_sources(documents, tempered_weights(), epochs=0.1, seed=seed)
            .select("doc_id")
            .collect()
        )

    assert (
        sample_doc_ids(corpus, 1)
        == sample_doc_ids(corpus.repartition(7), 1)
        != sample_doc_ids(corpus, 2)
    )


def test_poisson_quantile_matches_pmf_summation(spark):
    def compute_quantile(mean, probability):
        pmf = (
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
            for n in itertools.count()
        )
        return next(
            n for n, cdf in enumerate(itertools.accumulate(pmf)) if cdf > probability
        )

    cases = list(
        itertools.product(
            [1e-9, 0.3, 1.0, 7.5, 99.0, 2500.0], [1e-6, 0.2, 0.5, 0.9, 0.999999]
        )
    )
    quantile_col = poisson_quantile(build_poisson_cdf(col("mean")), col("draw"))
    result_df = create_local_dataframe(spark, cases, "mean double, draw double").select(
        "*", quantile_col
    )
    assert sorted(collect_rows(result_df)) == [
        (*case, compute_quantile(*case)) for case in cases
    ]


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, "x" * 999_997, "en", "b", 5),
    ]
    documents = with_extra_columns(
        create_local_dataframe(spark, [*rows, rows[1]], DOCUMENT_SCHEMA),
        "row",
        "draw",
        "copy_index",
        "size",
        "a.b",
    )
    assert collect_rows(
        compute_sampling_rates(documents, tempered_weights(1), 40), "source", "size"
    ) == [
        (None, 1),
        ("a", 2),
        ("b", 999_998),
    ]
    mixed_df = mix_sources(documents, tempered_weights(1), epochs=40)
    assert mixed_df.columns[5:] == [
        "row",
        "draw",
        "size",
        "a.b",
        "copy_index",
        "shuffle_key",
    ]
    counts = Counter(collect_values(mixed_df, "doc_id"))
    assert (
        20 < counts[1] < 60
        and 20 < counts[None] < 60
        and counts[2] % 2 == 0
        and 40 < counts[2] < 120
    )


def test_empty_input_or_weights_return_no_rows(spark, corpus):
    assert (
        mix_sources(
            create_local_dataframe(spark, [], DOCUMENT_SCHEMA), tempered_weights()
        ).count()
        == 0
    )
    assert mix_sources(corpus, fixed_weights({})).count() == 0


def test_query_samples_about_one_epoch_of_unmodified_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed_df = queries.source_mixing(spark, data_dir)
    sampled = collect_rows(mixed_df, *documents.columns)
    assert set(sampled) < set(collect_rows(documents)) and len(
        sampled
    ) == pytest.approx(documents.count(), rel=0.15)
