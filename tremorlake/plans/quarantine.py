"""Quarantine invalid records from an extraction so that nothing is silently dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tremorlake.functions.times import format_date_column
from tremorlake.sources.extract import Extraction
from tremorlake.tables.lake import Lake

FAILED_DOCUMENTS = "failed_documents"
REJECTED_FEATURES = "rejected_features"


def set_aside(
    lake: Lake, extraction: Extraction, rejected: DataFrame | None = None
) -> None:
    """Idempotently quarantine failed documents and `rejected` rows (by default, features without a valid time)."""
    if extraction.n_failures:
        _quarantine(lake, FAILED_DOCUMENTS, extraction.failures(), extraction.origin)
    if extraction.n_rejects:
        _quarantine(
            lake, REJECTED_FEATURES, extraction.rejects(rejected), extraction.position
        )


def _quarantine(
    lake: Lake, table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    # Partition by day so that the duplicate check does not scan the full history.
    lake.quarantine(table_name, ["run_day"]).append_new(
        df.withColumn("run_day", format_date_column("run_at")), key_columns
    )
