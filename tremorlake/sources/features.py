"""Flatten decoded GeoJSON documents into event rows."""

import zlib
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    inline_outer,
    is_variant_null,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tremorlake.functions.json_values import (
    as_integer,
    as_json_text,
    as_text,
    as_type,
    has_value,
)
from tremorlake.functions.times import HOUR_PARTITION_COLUMNS

# Known event properties returned by the service, with their storage types.
EVENT_PROPERTIES = StructType(
    [
        *(
            StructField(key, LongType())
            for key in ("time", "updated", "tz", "felt", "nst")
        ),
        *(
            StructField(key, DoubleType())
            for key in ("mag", "gap", "rms", "mmi", "dmin")
        ),
        *(
            StructField(key, StringType())
            for key in (
                "alert",
                "place",
                "status",
                "event_type",
                "mag_type",
                "ids",
                "sources",
                "remark",
            )
        ),
    ]
)

# Properties with these names are never promoted to their own columns.
RESERVED_KEYS = ("id", "geometry", "extracted_at", *HOUR_PARTITION_COLUMNS)

# Field metadata marking a string column that stores values of any JSON type as text.
ANY_JSON_METADATA = {"any_json": True}

# Holds a JSON object of the values that have no column in the schema or do not match their column's type.
RESCUED_DATA_COLUMN = "misfit_properties"


def unnest_features(
    documents: DataFrame, passthrough_columns: Sequence[str], outer: bool = False
) -> DataFrame:
    """Explode `features` into rows of `passthrough_columns`, `feature_index`, `feature_text` and the parsed `feature`.

    With `outer`, a document without features produces one row in which the last three are null. `feature` is also null
    for an individual feature that exceeds the limits of Spark's parser.
    """
    explode = posexplode_outer if outer else posexplode
    feature_texts = arrays_zip("features", "respelt_features")
    exploded_df = documents.select(
        *passthrough_columns, explode(feature_texts).alias("feature_index", "texts")
    )
    # Use a generator so the JSON is parsed only once, regardless of how the result is used downstream.
    parsed = F.explode(
        array(try_parse_json(coalesce("texts.respelt_features", "texts.features")))
    )
    return exploded_df.select(
        *passthrough_columns,
        "feature_index",
        col("texts.features").alias("feature_text"),
        parsed.alias("feature"),
    )


def all_properties() -> Column:
    """Return the properties of an unnested `feature` as a map of variants, or null if they are not a JSON object."""
    return try_variant_get("feature", "$.properties", "map<string, variant>")


def extract_feature_columns(
    features: DataFrame, keys: Iterable[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Add `id`, `geometry` as JSON text, and one variant column per property key.

    Return the DataFrame and a mapping from each key to its variant column name.
    A property named `id` or `geometry` overrides the feature's top-level field, even when the property is null.
    """
    variant_columns = {
        key: f"_value_{index}"
        for index, key in enumerate(dict.fromkeys(["id", "geometry", *keys]))
    }
    variant_schema = StructType(
        [StructField(key, VariantType()) for key in variant_columns]
    )
    # Use a generator so the feature is traversed only once, no matter how often its values are referenced.
    values = inline_outer(
        array(try_variant_get("feature", "$.properties", variant_schema.json()))
    )
    base_exprs = {
        name: f"coalesce({variant_columns[name]}, try_variant_get(feature, '$.{name}'))"
        for name in ("id", "geometry")
    }
    base_columns = (
        f"{as_text(base_exprs['id'])} AS id",
        f"{as_json_text(base_exprs['geometry'])} AS geometry",
    )
    return (
        features.select("*", values.alias(*variant_columns.values())).selectExpr(
            "*", *base_columns
        ),
        variant_columns,
    )


def flatten_features(
    features: DataFrame,
    schema: StructType,
    passthrough_columns: Sequence[str],
    stored_columns: Collection[str] = (),
    keep_surplus: bool = False,
) -> DataFrame:
    """Flatten features into `passthrough_columns`, `id`, `geometry`, `time`, and one column per key of `schema`.

    `time` is null unless it is a 64-bit integer. A value that does not fit its column's type is set to null and rescued
    into `misfit_properties`. With `keep_surplus`, values of keys missing from `schema` are rescued too.
    """
    fields = [field for field in schema if field.name not in (*RESERVED_KEYS, "time")]
    keys = [field.name for field in fields]
    output_names = {
        "time": "time",
        **column_names(
            keys,
            [*passthrough_columns, *RESERVED_KEYS, "time", RESCUED_DATA_COLUMN],
            stored_columns,
        ),
    }
    extracted_df, variant_columns = extract_feature_columns(features, output_names)

    cast_exprs = {"time": as_integer(variant_columns["time"])} | {
        field.name: _cast_property(field, variant_columns[field.name])
        for field in fields
    }
    metadata = {field.name: field.metadata for field in fields}
    columns = [
        F.expr(expr).alias(output_names[key], metadata=metadata.get(key))
        for key, expr in cast_exprs.items()
    ]
    return extracted_df.select(
        *passthrough_columns,
        "id",
        "geometry",
        *columns,
        _rescued_data(cast_exprs, variant_columns, keep_surplus).alias(
            RESCUED_DATA_COLUMN
        ),
    )


def column_names(
    keys: Iterable[str], reserved: Collection[str], stored: Collection[str] = ()
) -> dict[str, str]:
    """Map each property key to a safe column name.

    The key is used as is, unless it could collide with another column or trigger Spark's variable substitution.
    In that case a checksum of the key is appended, which keeps the name deterministic across batches.
    """
    claimed_names = {name.lower(): name for name in stored} | dict.fromkeys(
        ["", *map(str.lower, reserved)]
    )

    def resolve_name(key: str) -> str:
        if (
            claimed_names.setdefault(key.lower(), key) == key
            and "${" not in key
            and not key.startswith("_")
        ):
            return key
        return f"{key.replace('${', '{')}_{zlib.crc32(key.encode()):08x}"

    return {key: resolve_name(key) for key in keys}


def _rescued_data(
    cast_exprs: Mapping[str, str],
    variant_columns: Mapping[str, str],
    keep_surplus: bool,
) -> Column:
    has_rescued_data = F.expr(
        " OR ".join(
            f"{expr} IS NULL AND {has_value(variant_columns[key])}"
            for key, expr in cast_exprs.items()
        )
    )
    failed_casts = ", ".join(
        f"if({expr} IS NULL, {variant_columns[key]}, NULL)"
        for key, expr in cast_exprs.items()
    )
    rescued_values = map_from_arrays(
        lit(list(cast_exprs)), F.expr(f"array({failed_casts})")
    )
    if keep_surplus:
        known_keys = lit([*cast_exprs, *RESERVED_KEYS])
        extra_properties = map_filter(
            all_properties(),
            lambda key, v: ~array_contains(known_keys, key) & ~is_variant_null(v),
        )
        rescued_values = map_concat(rescued_values, extra_properties)
        has_rescued_data = has_rescued_data | (size(extra_properties) > 0)
    # The lambda also excludes this wide projection from whole-stage code generation, which would produce a single
    # method too large for the JVM to compile.
    return when(
        has_rescued_data,
        to_json(map_filter(rescued_values, lambda _, v: to_json(v) != "null")),
    )


def _cast_property(field: StructField, variant_column: str) -> str:
    if field.metadata == ANY_JSON_METADATA:
        return as_text(variant_column)
    return (
        as_integer(variant_column)
        if field.name == "updated"
        else as_type(variant_column, field.dataType)
    )
