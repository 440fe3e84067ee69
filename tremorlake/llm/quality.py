"""Quality filtering with two fixed base rules and a learned decision list, using only DataFrame operations.

All statistics are computed per row, so evaluating a corpus takes a single scan with no shuffle. Only training uses a
sample, and the learned rules are plain, human-readable Spark conditions.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tremorlake.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tremorlake.llm.frames import bounded_sample, let, with_struct_fields
from tremorlake.llm.words import WORD_PATTERN

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents with quality 0 in `labels` (`doc_id`, `quality`).

    Training uniformly samples at most `max_training_rows` labeled documents and uses those that pass the base rules.
    Null labels and IDs are ignored, and duplicate labels resolve to the lowest value. Returns no rules unless both
    classes are present.
    """
    unique_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = unique_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(matched_labels, "doc_id", max_training_rows)
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    stats_df = sample.select(
        "doc_id",
        "quality",
        explode(array(compute_text_statistics(col("text")))).alias("counts"),
    )
    features = _features(col("counts"))
    example = struct(col("quality") == 0, *features.values())
    examples = (
        stats_df.filter(~_fails_base_rules(col("counts")))
        .groupBy("doc_id")
        .agg(F.min(example))
    )
    training_rows = [tuple(values) for _, values in sorted(examples.collect())]
    feature_rows = np.array(
        [values[1:] for values in training_rows],
        dtype=[(name, float) for name in features],
    )
    return learn_rules(
        feature_rows, np.array([values[0] for values in training_rows], bool)
    )


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `compute_text_statistics` fields and the filter result to each row, replacing columns of the same name.

    `base_failed` is true if a text has fewer than 50 words or more than half are repeated. `rejected_by` is `base`, the
    text of the first matching learned rule, or null, in which case `kept` is true. Null or blank text has no words and
    fails. Texts are never truncated, rows are evaluated independently, and empty input produces an empty result.
    """
    return with_struct_fields(
        documents,
        let(
            compute_text_statistics(col("text")),
            lambda stats: _with_verdict(stats, rules),
        ),
    )


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their columns unchanged."""
    return documents.filter(
        let(
            compute_text_statistics(col("text")),
            lambda stats: _rejection_reason(stats, rules).isNull(),
        )
    )


def compute_text_statistics(text: Column) -> Column:
    """Compute a struct of counts over the full text, splitting words on ASCII whitespace.

    `word_chars` counts the code points in words, and `n_symbols` counts the characters `#*$%&|<>`. `n_lines` counts
    non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by word trigrams that occur more than once.
    """
    text = coalesce(text, lit(""))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_sorted_windows(words), _count_repeated_words),
            "n_lines": size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_punctuation": count_chars(r"\p{P}"),
        }
        return struct(
            *[metric.cast("bigint").alias(name) for name, metric in metrics.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _sorted_windows(words: Column) -> Column:
    """Return the `hash` and `start` of each word trigram, sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, start: Column) -> Column:
        trigram_hash = xxhash64(word, get(words, start + 1), get(words, start + 2))
        return struct(trigram_hash.alias("hash"), start.alias("start"))

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram)
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        return (trigram["hash"] == get(trigrams, i - 1)["hash"]) | (
            trigram["hash"] == get(trigrams, i + 1)["hash"]
        )

    positions = transform(
        F.filter(trigrams, is_repeated)["start"],
        lambda start: sequence(start, start + 2),
    )
    return size(array_distinct(flatten(positions)))


def _features(stats: Column) -> dict[str, Column]:
    """Return the features available to rules. All but `n_words` are ratios, so rules generalize across text lengths."""

    def ratio(numerator: str, denominator: str) -> Column:
        return stats[numerator] / greatest(stats[denominator], lit(1))

    return {
        "n_words": stats["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
    }


def _fails_base_rules(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
    )


def _rejection_reason(stats: Column, rules: Sequence[Rule]) -> Column:
    return when(_fails_base_rules(stats), "base").otherwise(
        first_matching_rule(rules, _features(stats))
    )


def _with_verdict(stats: Column, rules: Sequence[Rule]) -> Column:
    rejected_by = _rejection_reason(stats, rules)
    evaluated = stats.withField("base_failed", _fails_base_rules(stats)).withField(
        "kept", rejected_by.isNull()
    )
    return evaluated.withField("rejected_by", rejected_by)
