import math
import random

import pytest
from pyspark.sql.functions import lit

from tests.comparing import collect_rows
from tests.llm.corpora import generate_words, with_extra_columns
from tremorlake.llm import queries
from tremorlake.llm.urls import (
    UrlRule,
    filter_urls,
    label_by_host_words,
    extract_lexical_features,
    train_url_model,
)
from tremorlake.session import create_local_dataframe

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/a://b": ("net", "/a://b", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr/"
        + "é" * 200_000: ("a.org", "/fr/" + "é" * 200_000, "org/fr/", "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "block"),
        "http://É.net:80/": ("É.net:80", "/", None, "block"),
        **dict.fromkeys([None, "", "example.net/en/"], ("", "", None, "block")),
    }
    model = train_url_model(
        create_local_dataframe(
            spark,
            [("a", True), ("a", False), (None, False), ("b", None)],
            LABELLED_URL_SCHEMA,
        )
    )
    pages_df = create_local_dataframe(
        spark, enumerate(cases), "page_id int, url string"
    )
    pages_df = with_extra_columns(pages_df, "host", "row", "features", "a.b")
    verdicts_df = filter_urls(
        pages_df.union(pages_df),
        model,
        [*queries.URL_RULES, UrlRule("block", "org", "/fr/")],
    )
    expected = [
        (page_id, *case)
        for page_id, case in enumerate(cases.values())
        for _ in range(2)
    ]
    assert (
        collect_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_extracts_lexical_features_from_url(spark):
    features = extract_lexical_features(lit("http://aa-1.bb/x/y.php?a=1&b=%20#c"))
    row = (
        spark.range(1)
        .select(*[value.alias(name) for name, value in features.items()])
        .first()
    )
    counts = {
        "length": 34,
        "host_depth": 2,
        "path_depth": 2,
        "n_parameters": 2,
        "n_escapes": 1,
        "extension_length": 3,
    }
    assert {name: row[name] for name in counts} == counts and row[
        "digit_ratio"
    ] == pytest.approx(4 / 34)
    assert row["host_entropy"] == pytest.approx(math.log2(7) - 4 / 7)


def test_model_classifies_held_out_urls(spark):
    # The URLs are synthetic test data.
    def make_labelled_url(seed):
        rng, (site, section, page) = random.Random(seed), generate_words(3, seed)
        allowed_url = f"https://www.{site}.example/{section}/{page}{rng.choice(['', '.html', '?page=2'])}"
        blocked_urls = [
            f"http://{rng.getrandbits(60):x}.example/{page}",
            f"https://www.{site}.example/{page}?"
            + "&".join(
                f"{key}={rng.randrange(999)}" for key in generate_words(5, seed)
            ),
            f"https://www.{site}.invalid/{section}/{page}",
        ]
        return (allowed_url, False) if seed % 2 else (rng.choice(blocked_urls), True)

    model = train_url_model(
        create_local_dataframe(
            spark, map(make_labelled_url, range(900)), LABELLED_URL_SCHEMA
        ),
        max_training_rows=600,
        n_trees=5,
    )
    held_out_df = with_extra_columns(
        create_local_dataframe(
            spark,
            [*map(make_labelled_url, range(900, 1200)), (None, None)],
            LABELLED_URL_SCHEMA,
        ),
        "probability",
    )
    verdicts = collect_rows(filter_urls(held_out_df, model), "blocked", "verdict")
    assert (
        len(verdicts) == 301
        and sum(blocked == (verdict == "block") for blocked, verdict in verdicts) >= 290
    )
    assert filter_urls(held_out_df.limit(0), model).count() == 0


def test_allows_all_urls_when_training_set_is_empty(spark):
    pages_df = create_local_dataframe(
        spark,
        [("http://casino.example/",), ("http://roads.example/casino",)],
        "url string",
    )
    assert collect_rows(label_by_host_words(pages_df), "blocked") == [(False,), (True,)]
    assert (
        collect_rows(
            filter_urls(
                pages_df,
                train_url_model(create_local_dataframe(spark, [], LABELLED_URL_SCHEMA)),
            ),
            "verdict",
        )
        == [("allow",)] * 2
    )


def test_url_filter_applies_rules_and_blocks_few_unmatched_urls(spark, data_dir):
    verdicts_df = queries.url_filter(spark, data_dir)
    verdict_by_rule = {host + path: v for v, host, path in queries.URL_RULES}
    rows = collect_rows(verdicts_df, "rule", "verdict")
    assert len(rows) == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    assert all(verdict == verdict_by_rule[rule] for rule, verdict in rows if rule)
    assert 0 < rows.count((None, "block")) < 0.1 * rows.count((None, "allow"))
