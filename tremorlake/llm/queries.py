"""Predefined corpus jobs over the `documents`, `labels`, `embeddings` and `pages` tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tremorlake.llm import bpe, warc
from tremorlake.llm.frames import read_table
from tremorlake.llm.jaccard import jaccard_join
from tremorlake.llm.licenses import load_builtin_licenses, scan_licenses
from tremorlake.llm.mixing import mix_sources, tempered_weights
from tremorlake.llm.quality import evaluate_quality, learn_quality_rules
from tremorlake.llm.secret_scan import BASE_KINDS, EXAMPLE, LIVE, scan_secrets
from tremorlake.llm.substrings import remove_repeated_passages
from tremorlake.llm.top_k import top_k_by_inner_product
from tremorlake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_host_words,
    train_url_model,
)
from tremorlake.scratch import ScratchFolder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def get_default_tokenizer_path() -> str:
    """Return the path of the tokenizer used by these jobs, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses it matches or declares."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), load_builtin_licenses(spark)
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=5, threshold=0.75
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(
        bpe.encode(texts, get_default_tokenizer_path(), packed=True),
        get_default_tokenizer_path(),
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials as `kind:start:end` spans, and list which are live or widely copied examples.

    Each document is treated as a repository, with its source as the owner.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_secrets("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_secrets("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        format_spans(filter_secrets("status", LIVE)).alias("live_spans"),
        format_spans(filter_secrets("status", EXAMPLE)).alias("example_spans"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for each vector whose ID is divisible by 50, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_by_inner_product(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, scale=256
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), tempered_weights(0.5))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams seen in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), width=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to whole-file gzip archives, normalize them, and read every record back through the indexes."""
    monolithic_dir = ScratchFolder(spark, "monolithic-warc")
    normalized_dir = ScratchFolder(spark, "warc")
    try:
        warc.write_archives(read_table(spark, data_dir, "pages"), monolithic_dir.path)
        report = warc.normalize_archives(
            spark, monolithic_dir.path, normalized_dir.path
        )
    finally:
        monolithic_dir.discard()
    if damaged := report.dropna(subset="damage").first():
        raise OSError(
            f"{damaged['source']} could not be read back: {damaged['damage']}"
        )
    return warc.extract_page_captures(
        warc.read_records(warc.read_index(spark, normalized_dir.path))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from `labels`."""
    documents = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        documents, learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`, falling back to a tree model trained to detect unwanted hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, train_url_model(label_by_host_words(pages)), URL_RULES
    ).drop("url")
