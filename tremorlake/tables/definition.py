"""Table metadata (schema, partitioning, properties and version) and schema enforcement for incoming batches."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, raise_error, when
from pyspark.sql.types import NullType, StructField, StructType

from tremorlake.functions.values import as_column
from tremorlake.session import session_settings
from tremorlake.storage import has_data

# Retention periods for table history. Parquet does not retain deleted files, so only the run log applies them.
DEFAULT_PROPERTIES = {
    "logRetentionDuration": "interval 7 days",
    "deletedFileRetentionDuration": "interval 7 days",
}


@dataclass(frozen=True)
class Definition:
    """Table metadata that cannot be derived from the Parquet files, especially when the table is empty."""

    schema: StructType
    partition_by: tuple[str, ...]
    properties: Mapping[str, str]
    version: int = 0
    last_operation: str | None = None

    def to_json(self) -> str:
        fields = {
            "partition_by": self.partition_by,
            "properties": dict(self.properties),
        }
        history = {"version": self.version, "last_operation": self.last_operation}
        return json.dumps({**fields, **history, "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Definition":
        fields = json.loads(text)
        return cls(
            StructType.fromJson(fields.pop("schema")),
            tuple(fields.pop("partition_by")),
            **fields,
        )

    def after(self, operation: str) -> "Definition":
        """Return a copy with the version incremented and `operation` recorded as the last successful write."""
        return replace(self, version=self.version + 1, last_operation=operation)

    def merged_with(self, schema: StructType) -> "Definition":
        """Return a copy with the new columns from `schema` appended. Names are case-insensitive, as in Spark."""
        existing_names = {name.lower() for name in self.schema.names}
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name.lower() not in existing_names
        ]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def conform(self, batch: DataFrame) -> DataFrame:
        """Rename and cast the batch's columns to match the table schema.

        A lossy cast, such as 3.5 to bigint, fails the write before it commits.
        New `NullType` columns are dropped to avoid persisting an unusable type in the schema.
        """
        stored_fields = {field.name.lower(): field for field in self.schema}
        target_fields = {
            field.name: stored_fields.get(field.name.lower(), field)
            for field in batch.schema
        }
        null_type_columns = [
            name
            for name, target in target_fields.items()
            if isinstance(target.dataType, NullType)
        ]
        casts = {
            target_fields[field.name].name: _cast_or_raise(
                field, target_fields[field.name]
            )
            for field in batch.schema
            if field.simpleString() != target_fields[field.name].simpleString()
        }
        return (
            batch.withColumns(casts).drop(*null_type_columns)
            if casts or null_type_columns
            else batch
        )


def infer_definition(spark: SparkSession, path: str) -> Definition | None:
    """Infer the definition of an externally written Parquet table, or return None if `path` has no data.

    Raises if the path contains non-Parquet files, so it is never treated as empty and overwritten.
    """
    if not has_data(spark, path):
        return None
    try:
        with session_settings(
            spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
        ):
            df = spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    candidate_columns = [
        segment.partition("=")[0]
        for segment in df.inputFiles()[0].split("/")
        if "=" in segment
    ]
    return Definition(
        df.schema, tuple(name for name in candidate_columns if name in df.columns), {}
    )


def _cast_or_raise(field: StructField, stored: StructField) -> Column:
    value = as_column(field.name)
    converted = value.try_cast(stored.dataType)
    if (
        isinstance(field.dataType, NullType)
        or field.dataType.simpleString() == stored.dataType.simpleString()
    ):
        return converted
    error_prefix = lit(
        f"Column {stored.name} is {stored.dataType.simpleString()} and cannot hold "
    )
    is_lossless = converted.try_cast(field.dataType).eqNullSafe(value)
    return when(is_lossless, converted).otherwise(
        raise_error(concat(error_prefix, value.cast("string")))
    )
