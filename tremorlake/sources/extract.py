"""Extract event rows from raw responses, tracking rejected features and failed documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when
from pyspark.sql.types import StructType

from tremorlake.functions.json_values import as_integer
from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    derive_hour_partitions,
    format_timestamp_column,
)
from tremorlake.functions.values import quoted
from tremorlake.scratch import ScratchFolder
from tremorlake.session import session_settings, use_small_arrow_batches
from tremorlake.sources.features import flatten_features, unnest_features
from tremorlake.sources.properties import flatten_discovered
from tremorlake.sources.responses import decode_event_responses

NO_USABLE_TIME = "no_usable_time"
UNREADABLE_FEATURE = "unreadable_feature"

# Variant shredding would store 14 and 14.0 in the same typed column, making them indistinguishable.
_DISABLE_VARIANT_SHREDDING_CONF = {"spark.sql.variant.writeShredding.enabled": "false"}
_TIME_EXPR = "try_variant_get(feature, '$.properties.time')"


@dataclass(frozen=True)
class Extraction:
    """Parsed features from a batch of documents, materialized to avoid reparsing downstream.

    `rows` has one row per feature, with its `time` and hour partition, plus a row with a null `feature_index` for each
    document without features. When used as a context manager, it deletes its scratch directory on exit.
    """

    rows: DataFrame
    origin: Sequence[str]
    row_count: int
    last_value: int | None
    cursor: int | None
    n_time_keys: int
    n_rejects: int
    n_failures: int
    _schema: StructType | None
    _stored: StructType
    _folder: ScratchFolder

    @property
    def position(self) -> list[str]:
        """The key columns that uniquely identify a feature."""
        return [*self.origin, "feature_index"]

    def flatten(
        self, df: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return `passthrough_columns` and the flattened properties of `df`. Schema inference uses only these rows."""
        if self._schema is None:
            return flatten_discovered(df, passthrough_columns, self._stored)
        return flatten_features(
            df, self._schema, passthrough_columns, self._stored.names
        )

    def events(self, df: DataFrame | None = None) -> DataFrame:
        """Return the features in `df` (by default, those with a valid time) in the events table's column layout."""
        metadata_columns = [*HOUR_PARTITION_COLUMNS, "extracted_at"]
        df = self.rows.filter(col("time").isNotNull()) if df is None else df
        flattened_df = self.flatten(
            df.withColumn("extracted_at", format_timestamp_column("run_at")),
            [*self.position, *metadata_columns],
        )
        return flattened_df.selectExpr(
            *[
                quoted(name)
                for name in flattened_df.columns
                if name not in metadata_columns
            ],
            *metadata_columns,
        )

    def rejects(self, df: DataFrame | None = None) -> DataFrame:
        """Return the raw text and rejection reason of the features in `df` (by default, those without a valid time)."""
        df = self.rows.filter(col("rejected_feature").isNotNull()) if df is None else df
        rejection_exprs = "rejection AS reason", "rejected_feature AS feature"
        return df.selectExpr(*self.origin, "run_at", "feature_index", *rejection_exprs)

    def failures(self) -> DataFrame:
        """Return the failed documents and their failure reasons."""
        failed_df = self.rows.filter(col("failure_reason").isNotNull())
        return failed_df.select(
            *self.origin, "run_at", col("failure_reason").alias("reason")
        )

    def __enter__(self) -> "Extraction":
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()


def cursor_time() -> Column:
    """Return a feature's `time`, or null if it is after `run_at`. A future cursor would block subsequent loads."""
    return when(col("time") <= col("run_at"), col("time"))


def extract_events(
    responses: DataFrame,
    schema: StructType | None = None,
    stored: StructType | None = None,
) -> Extraction:
    """Decode responses from the events endpoint and extract their features. See `extract_documents`."""
    return extract_documents(
        decode_event_responses(responses), ["response_id"], schema, stored
    )


def extract_documents(
    documents: DataFrame,
    origin: Sequence[str],
    schema: StructType | None = None,
    stored: StructType | None = None,
    context: Sequence[str] = (),
) -> Extraction:
    """Parse the features of decoded documents and derive their UTC hour partition columns.

    The `origin` columns identify the source document, and the `context` columns are kept for filtering. `schema`
    declares the properties to keep. If omitted, it is inferred, and columns in the `stored` schema keep their types.
    """
    documents = documents.withColumnRenamed("reason", "failure_reason")
    features_df = unnest_features(
        documents, [*origin, *context, "run_at", "failure_reason"], outer=True
    )
    is_rejected = col("time").isNull() & col("feature_index").isNotNull()
    derived_columns = {
        "rejected_feature": when(is_rejected, col("feature_text")),
        "rejection": when(
            is_rejected,
            when(isnull("feature"), UNREADABLE_FEATURE).otherwise(NO_USABLE_TIME),
        ),
        "has_time_key": expr(f"{_TIME_EXPR} IS NOT NULL"),
        **derive_hour_partitions("time"),
    }
    observation = Observation()
    parsed_df = (
        features_df.withColumn("time", expr(as_integer(_TIME_EXPR)))
        .withColumns(derived_columns)
        .drop("feature_text")
    )
    parsed_df = parsed_df.observe(
        observation,
        count("time").alias("row_count"),
        F.max("time").alias("last_value"),
        F.max(cursor_time()).alias("cursor"),
        count_if("has_time_key").alias("n_time_keys"),
        count("rejected_feature").alias("n_rejects"),
        count("failure_reason").alias("n_failures"),
    )
    folder = ScratchFolder(documents.sparkSession, "extraction")
    with session_settings(
        documents.sparkSession, _DISABLE_VARIANT_SHREDDING_CONF
    ), use_small_arrow_batches(documents.sparkSession):
        parsed_df = folder.store(parsed_df)
    return Extraction(
        parsed_df,
        origin,
        **observation.get,
        _schema=schema,
        _stored=stored or StructType(),
        _folder=folder,
    )
