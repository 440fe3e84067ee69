"""Secret scanning that uses corpus-wide ownership counts to distinguish leaked credentials from examples.

A real credential belongs to a single owner, however often that owner repeats it. A value found in many repositories
with unrelated owners was copied from documentation or a template. Only hashes of the values are shuffled and stored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.llm.frames import store
from tremorlake.llm.secret_patterns import (
    BASE_DETECTORS,
    CANDIDATE_SCHEMA,
    DETECTORS,
    find_candidates,
)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Replacement text for redacted values, by status.
REDACTION_MARKERS = {LIVE: "[SECRET]", EXAMPLE: "[EXAMPLE]", PLACEHOLDER: "[EXAMPLE]"}


def classify_secrets(
    documents: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return one row per candidate secret in `text`, with the `n_repositories` and `n_owners` that share its value.

    `repository` and `owner` are column names. Nulls are not counted, so unknown owners never make a value an example.
    `status` is `example` if both counts reach their thresholds, else `live` if the value looks random, else
    `placeholder`. The `start` to `end` span includes the key of an assignment; `value_start` to `value_end` does not.
    """
    ownership_columns = col(repository).alias("repository"), col(owner).alias("owner")
    texts = documents.select(
        "doc_id",
        _row_key(),
        *ownership_columns,
        col("text").cast("binary").alias("text")
    )
    schema = StructType(
        [*texts.drop("text").schema, *from_arrow_schema(CANDIDATE_SCHEMA)]
    )
    candidates = store(texts.mapInArrow(find_candidates, schema))
    # Spark deduplicates (hash, repository) and (hash, owner) before grouping by hash, so common values cause no skew.
    counts = count_distinct("repository").alias("n_repositories"), count_distinct(
        "owner"
    ).alias("n_owners")
    ownership_counts = store(candidates.groupBy("secret_hash").agg(*counts))
    is_widespread = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    status = (
        when(is_widespread, EXAMPLE)
        .when(col("looks_live"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    return (
        candidates.join(ownership_counts, "secret_hash")
        .withColumn("status", status)
        .drop("looks_live")
    )


def scan_secrets(documents: DataFrame, **ownership_options) -> DataFrame:
    """Return `doc_id` and `secrets` for each input row, with secrets sorted by start offset and then detector order.

    Each secret has the `kind`, `status` and offsets from `classify_secrets`, which receives `ownership_options`. All
    candidates from the base detectors are reported; other candidates are reported only if they are live.

    Null or empty text has no secrets, and texts are never truncated. Rows with a null or duplicate ID get the secrets
    found in their own text. Other columns are ignored, and empty input produces an empty result.
    """
    rows = documents.select("doc_id", _row_key())
    with_secrets = rows.join(
        _group_secrets_by_row(documents, ownership_options), "row_key", "left"
    )
    return with_secrets.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def redact_secrets(documents: DataFrame, **ownership_options) -> DataFrame:
    """Replace each secret value that `scan_secrets` finds in `text` with the redaction marker for its status.

    Overlapping values are merged into one marker. All rows and columns are kept, and text without secrets is unchanged.
    """
    passthrough = struct("*").withField("text", lit(""))
    rows = documents.select(
        passthrough.alias("row"), _row_key(), col("text").cast("binary").alias("text")
    )
    with_secrets = rows.join(
        store(_group_secrets_by_row(documents, ownership_options)), "row_key", "left"
    ).drop("row_key")
    redacted = with_secrets.mapInArrow(
        _redact_batches, with_secrets.drop("secrets").schema
    )
    return redacted.select(
        col("row").withField("text", col("text").cast("string")).alias("row")
    ).select("row.*")


def _row_key() -> Column:
    """Build a null-safe join key from `doc_id` and a hash of `text`."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def _group_secrets_by_row(documents: DataFrame, ownership_options: dict) -> DataFrame:
    candidates = classify_secrets(documents, **ownership_options)
    reported = candidates.where(col("kind").isin(*BASE_KINDS) | (col("status") == LIVE))
    detector_order = array_position(
        lit([detector.kind for detector in DETECTORS]), col("kind")
    ).alias("order")
    secrets = collect_set(
        struct(
            "start", detector_order, "end", "kind", "status", "value_start", "value_end"
        )
    )
    sorted_secrets = transform(
        sort_array(secrets), lambda secret: secret.dropFields("order")
    )
    return reported.groupBy("row_key").agg(sorted_secrets.alias("secrets"))


def _redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, secrets = batch["text"], batch["secrets"]
        redacted = [
            _redact(texts[row].as_py(), secrets[row].as_py())
            for row in np.flatnonzero(secrets.is_valid())
        ]
        texts = pc.replace_with_mask(
            texts, secrets.is_valid(), pa.array(redacted, texts.type)
        )
        yield pa.record_batch({"row": batch["row"], "text": texts})


def _redact(content: bytes, secrets: list[dict]) -> bytes:
    text = content.decode(errors="replace")
    parts = []
    offset = 0
    for secret in sorted(
        secrets, key=lambda secret: (secret["value_start"], secret["status"] != LIVE)
    ):
        if secret["value_start"] >= offset:
            parts += [
                text[offset : secret["value_start"]],
                REDACTION_MARKERS[secret["status"]],
            ]
        offset = max(offset, secret["value_end"])
    return "".join([*parts, text[offset:]]).encode()
