"""Strict JSON parsing and typed accessors for the parsed values.

Values are stored as variants, which preserve their JSON type. This distinguishes `12` from `"12"` and `12.0`,
and lets a value of the wrong type become null without affecting the rest of the document.

The accessors take and return SQL expression strings. They are applied to every property of a feature, and using
strings builds a wide projection in a few JVM calls instead of thousands.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    lit,
    md5,
    try_parse_json,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)


def with_json_object(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse `text` as JSON and add the `well_formed` and `document` columns.

    `well_formed` is true if the input is exactly one JSON value. `document` is that value cast to the struct or
    map type `schema`, or null if it is not an object. Intended for small values; use `json_features` for whole
    documents. Duplicate keys are well-formed only if the session allows them, as sessions from `build_session` do.
    """
    # Spark's parser ignores content after the first value. Wrapping the input in an array forces it to keep parsing.
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), "_end_mark", lit('"]')))
    # The sentinel is a hash of the input, so malformed input cannot embed it to pass the completeness check.
    sentinel_df = df.withColumn("_end_mark", md5(coalesce(text, lit(""))))
    is_complete = "try_variant_get(_parsed, '$[1]', 'string') <=> _end_mark"
    document_sql = (
        f"if({is_complete}, try_variant_get(_parsed, '$[0]', '{schema}'), NULL)"
    )
    # Generators block predicate pushdown, so each step is evaluated once regardless of how the result is used.
    parsed_df = sentinel_df.select("*", explode(array(wrapped)).alias("_parsed"))
    unwrap_sql = f"inline(array(struct({is_complete} AS well_formed, {document_sql} AS document)))"
    return parsed_df.selectExpr("*", unwrap_sql).drop("_parsed", "_end_mark")


def json_kind(value: str) -> str:
    """Return the JSON type (null, integer, fraction, string, boolean, array or object), or SQL null if missing.

    An integer is a number written without a fractional part or exponent.
    """
    overflows_bigint = (
        f"{_is_whole_decimal(value)} AND try_cast({value} AS bigint) IS NULL"
    )
    return f"""CASE substring({_variant_type(value)}, 1, 3)
        WHEN 'STR' THEN 'string' WHEN 'BIG' THEN 'integer' WHEN 'VOI' THEN 'null'
        WHEN 'DEC' THEN if({overflows_bigint}, 'integer', 'fraction') WHEN 'DOU' THEN 'fraction'
        WHEN 'BOO' THEN 'boolean' WHEN 'ARR' THEN 'array' WHEN 'OBJ' THEN 'object' END"""


def has_value(value: str) -> str:
    """Check that a value is neither missing nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def as_integer(value: str) -> str:
    """Cast a 64-bit integer written without a fractional part or exponent to bigint. Other values become null."""
    return _cast_if(f"{_variant_type(value)} = 'BIGINT'", value, "bigint")


def as_text(value: str) -> str:
    """Return strings unchanged and serialize other values to JSON. JSON null becomes SQL null."""
    return f"try_cast({value} AS string)"


def as_json_text(value: str) -> str:
    """Serialize any value to JSON. JSON null becomes SQL null."""
    return f"if(is_variant_null({value}), NULL, to_json({value}))"


def as_type(value: str, data_type: DataType) -> str:
    """Cast a value to `data_type`, returning null if its JSON type is incompatible.

    Integral types accept numbers that convert losslessly, such as 14 and 14.0.
    """
    source_type = _variant_type(value)
    target_type = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        number = f"try_cast({value} AS double)"
        is_whole_double = f"{source_type} = 'DOUBLE' AND {number} = rint({number}) AND {number} < {2.0**63}"
        return _cast_if(
            f"{source_type} = 'BIGINT' OR {_is_whole_decimal(value)} OR {is_whole_double}",
            value,
            target_type,
        )
    if isinstance(data_type, FractionalType):
        return _cast_if(
            f"substring_index({source_type}, '(', 1) IN ('BIGINT', 'DOUBLE', 'DECIMAL')",
            value,
            target_type,
        )
    if isinstance(data_type, StringType | BooleanType):
        return _cast_if(f"{source_type} = '{target_type.upper()}'", value, target_type)
    return f"try_cast({value} AS {target_type})"


def _variant_type(value: str) -> str:
    """Return a variant's type: VOID, BOOLEAN, STRING, BIGINT, DECIMAL(p,s), DOUBLE, ARRAY<...> or OBJECT<...>."""
    return f"schema_of_variant({value})"


def _is_whole_decimal(value: str) -> str:
    return f"endswith({_variant_type(value)}, ',0)')"


def _cast_if(condition: str, value: str, target_type: str) -> str:
    return f"if({condition}, try_cast({value} AS {target_type}), NULL)"
