"""Schema inference, type validation and schema drift detection for dynamic property keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tremorlake.functions.json_values import as_type, has_value, json_kind
from tremorlake.sources.features import (
    ANY_JSON_METADATA,
    EVENT_PROPERTIES,
    RESERVED_KEYS,
    all_properties,
    flatten_features,
    extract_feature_columns,
)

# Limit on property columns per table. Once it is reached, values of new keys are stored as JSON in one column.
MAX_PROPERTY_COLUMNS = 200

_LARGEST_EXACT_DOUBLE = 2**53
_COUNTED_KINDS = {
    "n_null": ["null"],
    "n_integer": ["integer"],
    "n_fraction": ["fraction"],
    "n_string": ["string"],
    "n_boolean": ["boolean"],
    "n_nested": ["array", "object"],
}


def count_properties(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count values per JSON type and find the largest absolute integer, grouped by top-level key and `by` columns."""
    properties_df = features.select(
        *by, explode(all_properties()).alias("property_name", "value")
    )
    counts = [
        count_if(col("kind").isin(json_types)).alias(name)
        for name, json_types in _COUNTED_KINDS.items()
    ]
    largest_integer = expr(
        "max(if(kind = 'integer', abs(try_cast(value AS double)), NULL))"
    ).alias("largest_integer")
    return (
        properties_df.withColumn("kind", expr(json_kind("value")))
        .groupBy(*by, "property_name")
        .agg(*counts, largest_integer)
    )


def resolve_types(counts: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum `count_properties` per key, infer a `column_type` that fits all its values, and add any `aggregates`."""
    type_counts = {name: F.sum(name) for name in _COUNTED_KINDS}
    numeric_count = type_counts["n_integer"] + type_counts["n_fraction"]
    non_null_count = F.sum("n_filled")
    column_type = (
        when(non_null_count == 0, None)
        .when(non_null_count == type_counts["n_integer"], "bigint")
        .when(non_null_count == numeric_count, "double")
        .when(non_null_count == type_counts["n_boolean"], "boolean")
        .when(non_null_count == type_counts["n_nested"], "nested")
        .otherwise("string")
    )
    totals = [total.alias(name) for name, total in type_counts.items()]
    return (
        _with_non_null_count(counts)
        .groupBy("property_name")
        .agg(*totals, column_type.alias("column_type"), *aggregates)
    )


def resolve_schema(counts: DataFrame, *declared_schemas: StructType) -> StructType:
    """Infer a schema with one field per key that has a non-null value, dropping all-null columns.

    The first of the `declared_schemas` that contains a key determines its type. Other numbers are stored as
    doubles where that is lossless, so that 4 in one batch and 4.5 in the next fit the same column.
    If the new keys exceed the column limit, only those more frequent than every excluded key are added.
    """
    declared_fields: dict[str, StructField] = {}
    for field in (field for schema in declared_schemas for field in schema):
        declared_fields.setdefault(field.name, field)
    max_new_fields = max(MAX_PROPERTY_COLUMNS - len(declared_fields), 0)
    is_new = ~col("property_name").isin(*declared_fields)
    aggregates = F.max("largest_integer").alias("largest_integer"), F.sum(
        "n_filled"
    ).alias("frequency")
    types_df = resolve_types(counts, *aggregates).dropna(subset="column_type")
    key_stats = types_df.orderBy(is_new, desc("frequency")).take(
        len(declared_fields) + max_new_fields + 1
    )
    observed_keys = {row["property_name"] for row in key_stats}
    new_key_stats = [
        row for row in key_stats if row["property_name"] not in declared_fields
    ]
    frequency_cutoff = (
        new_key_stats[max_new_fields]["frequency"]
        if len(new_key_stats) > max_new_fields
        else 0
    )
    new_fields = [
        _new_field(row)
        for row in sorted(new_key_stats)
        if row["frequency"] > frequency_cutoff
    ]
    return StructType(
        [
            *(
                field
                for name, field in declared_fields.items()
                if name in observed_keys
            ),
            *new_fields,
        ]
    )


def flatten_discovered(
    features: DataFrame, passthrough_columns: Sequence[str], stored: StructType
) -> DataFrame:
    """Flatten features with an inferred schema, preserving all values. Properties in `stored` keep their types."""
    schema = resolve_schema(count_properties(features), stored, EVENT_PROPERTIES)
    return flatten_features(
        features, schema, passthrough_columns, stored.names, keep_surplus=True
    )


def detect_schema_drift(counts: DataFrame, batch_sizes: DataFrame) -> DataFrame:
    """Report how each run changes a table's property columns when the runs are loaded in order.

    `counts` is `count_properties` grouped by `run_at`, and `batch_sizes` has each run's `n_rows`. A key with non-null
    values is `added` the first time and `kept` afterwards. A key without them is `null_filled` if the table already
    has the column, and `dropped` otherwise.
    """
    observed_df = _with_non_null_count(counts).select(
        "run_at", col("property_name").alias("column_name"), "n_filled"
    )
    has_values = col("n_filled") > 0
    # The list stays small: one timestamp per scheduled run, regardless of data volume.
    run_times = batch_sizes.agg(collect_list("run_at")).scalar()
    column_runs_df = (
        observed_df.filter(has_values)
        .select("column_name")
        .distinct()
        .withColumn("runs", run_times)
    )
    added_at = F.min(when(has_values, col("run_at"))).over(
        Window.partitionBy("column_name")
    )
    column_exists = col("added_at") < col("run_at")
    drift = (
        when(has_values & column_exists, "kept")
        .when(has_values, "added")
        .when(column_exists, "null_filled")
    )
    return (
        column_runs_df.select("column_name", explode("runs").alias("run_at"))
        .join(observed_df, ["run_at", "column_name"], "full")
        .filter(~col("column_name").isin(*RESERVED_KEYS))
        .withColumn("added_at", added_at)
        .filter(col("n_filled").isNotNull() | column_exists)
        .join(batch_sizes, "run_at")
        .select(
            "run_at",
            "column_name",
            "n_rows",
            "n_filled",
            drift.otherwise("dropped").alias("drift"),
        )
        .fillna({"n_filled": 0})
    )


def check_types(
    features: DataFrame, schema: StructType, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Validate feature properties against the types declared in `schema`.

    Return `passthrough_columns`, `id`, `geometry`, the cast properties as `typed`, `violations` and `feature`.
    A violation is `lossy` for a number that an integer column cannot hold, and `wrong_type` otherwise.
    For invalid features, `feature` is the text exactly as received; for valid ones, it and `violations` are null.
    """
    extracted_df, variant_columns = extract_feature_columns(features, schema.names)
    typed = struct(
        *[
            expr(as_type(variant_columns[field.name], field.dataType)).alias(field.name)
            for field in schema
        ]
    )
    violation_conditions = {
        field.name: _is_type_violation(field, variant_columns[field.name])
        for field in schema
    }
    violation_structs = [
        when(
            expr(violation_conditions[field.name]),
            _violation_struct(field, variant_columns[field.name]),
        )
        for field in schema
    ]
    violations = when(
        expr(" OR ".join(violation_conditions.values())),
        array_compact(array(*violation_structs)),
    )
    raw_feature = when(col("violations").isNotNull(), col("feature_text")).alias(
        "feature"
    )
    validated_df = extracted_df.withColumns({"typed": typed, "violations": violations})
    return validated_df.select(
        *passthrough_columns, "id", "geometry", "typed", "violations", raw_feature
    )


def _with_non_null_count(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "n_filled",
        expr(" + ".join(name for name in _COUNTED_KINDS if name != "n_null")),
    )


def _is_type_violation(field: StructField, variant_column: str) -> str:
    return f"{as_type(variant_column, field.dataType)} IS NULL AND {has_value(variant_column)}"


def _violation_struct(field: StructField, variant_column: str) -> Column:
    found_type = f"if({json_kind(variant_column)} IN ('integer', 'fraction'), 'number', {json_kind(variant_column)})"
    is_lossy = f"{isinstance(field.dataType, IntegralType)} AND {found_type} = 'number'"
    return struct(
        lit(field.name).alias("property_name"),
        lit(field.dataType.simpleString()).alias("declared_type"),
        expr(found_type).alias("found_type"),
        expr(f"if({is_lossy}, 'lossy', 'wrong_type')").alias("reason"),
    )


def _new_field(stats: Row) -> StructField:
    name = stats["property_name"]
    column_type = stats["column_type"]
    if column_type == "bigint" and _LARGEST_EXACT_DOUBLE <= stats["largest_integer"]:
        return StructField(name, LongType())
    if column_type in ("bigint", "double"):
        return StructField(name, DoubleType())
    if column_type == "boolean":
        return StructField(name, BooleanType())
    return StructField(name, StringType(), metadata=ANY_JSON_METADATA)
