"""Small synthetic corpora and pure Python reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.session import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], n_sources: int = 3
) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential ids starting at 0."""
    rows = [
        (doc_id, text, "en", f"src{doc_id % n_sources}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3, "doc_id")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.select("*", *[lit(name).alias(name) for name in names])


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(n_words: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join("etaoinshrd"[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]


def apply_random_edits(words: Sequence[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions, deletions or duplications."""
    rng, edited = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [[f"edit{rng.randrange(20)}"], [], [edited[index]] * 2]
        )
    return edited


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_in_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df))
