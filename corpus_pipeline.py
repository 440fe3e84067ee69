"""Pipeline from raw documents to shuffled token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input columns, regardless of their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tremorlake.llm import bpe
from tremorlake.llm.frames import read_table, store
from tremorlake.llm.jaccard import drop_near_duplicates
from tremorlake.llm.mixing import mix_sources, tempered_weights
from tremorlake.llm.quality import filter_by_quality, learn_quality_rules
from tremorlake.llm.queries import get_default_tokenizer_path
from tremorlake.llm.secret_scan import redact_secrets
from tremorlake.scratch import ScratchFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the base rules and rules learned from `labels`. Null and empty texts are dropped; duplicates are kept."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Texts without words are kept; null ids are dropped."""
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute `n_chars`. All rows are kept, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null is treated as a separate source. Upsampled copies of a document share its `doc_id`.
    """
    metadata = struct("*").withField("text", lit("")).alias("row")
    mixed_df = mix_sources(
        docs.select("doc_id", "source", "text", metadata), tempered_weights(0.5)
    )
    return mixed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`. Null or empty text produces no tokens."""
    return bpe.encode(docs, get_default_tokenizer_path())


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each output as Parquet before deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        docs = store(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
