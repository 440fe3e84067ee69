"""Filter URLs using explicit rules, falling back to gradient-boosted trees over lexical features."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from tremorlake.llm.frames import Workspace, bounded_sample, let, store

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, piracy and advertising sites.
UNWANTED_HOST_WORDS = (
    *("bet", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pharma", "pills", "viagra"),
    *("torrent", "warez"),
    *("ads", "adserver", "spam", "track", "tracker"),
)

_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Pseudo-count for smoothing each suffix's block rate toward the global rate.
_PRIOR_URLS = 20
_TRAINING_TASKS = 4


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and the label statistics its features need. `trees` is None unless the labels include both classes."""

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `block_probability` of each `url`."""
        if self.trees is None:
            return df.withColumn("block_probability", lit(self.block_rate))
        scored = self.trees.transform(_add_features(df, self.suffixes, self.block_rate))
        return scored.select(
            *df.columns,
            vector_to_array(col("probability"))[1].alias("block_probability"),
        )


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels when no reviewed ones exist: a `url` is `blocked` if its host contains one of `words`."""
    has_word = extract_host(col("url")).rlike(
        f"(?<![a-z])(?:{'|'.join(map(re.escape, words)) or '(?!)'})(?![a-z])"
    )
    return pages.select("url", has_word.alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    max_training_rows: int = 50_000,
    n_trees: int = 15,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a GBT classifier on `url` and `blocked`, using a uniform sample of at most `max_training_rows` distinct URLs.

    Host suffix statistics are computed over all labelled URLs. Rows with a null URL or label are dropped. URLs are
    deduplicated and labelled as blocked if any of their rows is blocked.
    """
    with Workspace() as workspace:
        label = F.max(col("blocked").cast("boolean")).cast("double").alias("label")
        urls = workspace.store(
            labelled.dropna(subset=["url", "blocked"]).groupBy("url").agg(label)
        )
        by_suffix = urls.groupBy(_extract_host_suffix(col("url")).alias("suffix"))
        suffix_counts = store(
            by_suffix.agg(count("*").alias("n_urls"), F.sum("label").alias("n_blocked"))
        )
        block_rate = (
            suffix_counts.agg(try_divide(F.sum("n_blocked"), F.sum("n_urls"))).first()[
                0
            ]
            or 0.0
        )
        if block_rate in (0, 1):
            return UrlModel(suffix_counts, block_rate, None)
        # Boosting runs one job per level of each tree, and the sample is too small to benefit from many tasks per job.
        sample = _add_features(
            bounded_sample(urls, "url", max_training_rows), suffix_counts, block_rate
        )
        training_data = workspace.store(sample.select("features", "label")).coalesce(
            _TRAINING_TASKS
        )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=seed,
            checkpointInterval=-1,
        )
        return UrlModel(suffix_counts, block_rate, classifier.fit(training_data))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability`, replacing any existing columns with those names.

    The matching rule with the longest combined host and path takes precedence, with ties going to the first listed.
    If no rule matches, `rule` is null and the URL is blocked if the model's probability exceeds `threshold`. Null URLs
    and URLs without `://` have an empty host and path. URLs are never truncated, rows are classified independently,
    and empty input gives an empty result.
    """
    scored = model.score(
        pages.select(struct("*").alias("row"), col("url").cast("string").alias("url"))
    )
    scored = scored.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    matched_rule = when(lit(False), lit(None).cast("array<string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        path_matches = col("path").startswith(rule.path)
        matched_rule = matched_rule.when(
            host_matches & path_matches, lit([rule.host + rule.path, rule.verdict])
        )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": matched_rule[0], "verdict": coalesce(matched_rule[1], model_verdict)}
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return classified.select(*passthrough_columns, *_ADDED_COLUMNS)


def extract_lexical_features(url: Column) -> dict[str, Column]:
    """Return non-null numeric features derived from the URL string."""
    url = coalesce(url, lit(""))
    host = extract_host(url)
    path = extract_path(url)
    query = _extract_url_part(url, 3)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "entropy": let(url, _entropy),
        "host_entropy": let(host, _entropy),
        "n_parameters": count_matches(query, "[^&;]+"),
        "n_escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "suffix_length": length(_extract_host_suffix(url)),
        "extension_length": length(regexp_extract(path, r"\.([A-Za-z0-9]+)\z", 1)),
    }


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def _extract_host_suffix(url: Column) -> Column:
    """Return the last label of the host, without the port."""
    return substring_index(substring_index(extract_host(url), ".", -1), ":", 1)


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - let(probability, lambda p: p * log2(p))

    return when(text == "", 0.0).otherwise(
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    )


def _add_features(
    df: DataFrame, suffix_counts: DataFrame, block_rate: float
) -> DataFrame:
    joined = df.withColumn("suffix", _extract_host_suffix(col("url"))).join(
        suffix_counts, "suffix", "left"
    )
    n_urls, n_blocked = (coalesce(name, lit(0)) for name in ("n_urls", "n_blocked"))
    suffix_features = log1p(n_urls), (n_blocked + _PRIOR_URLS * block_rate) / (
        n_urls + _PRIOR_URLS
    )
    features = array(
        *extract_lexical_features(col("url")).values(), *suffix_features
    ).cast("array<double>")
    return joined.withColumn("features", array_to_vector(features))
