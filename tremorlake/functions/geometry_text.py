"""Parse geometry strings stored as JSON or, by legacy loaders, as the repr of a Python dict."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from tremorlake.functions.json_values import as_type, with_json_object

COORDINATES = ("longitude", "latitude", "depth_km")

# Fast path: nearly every geometry is a simple point, and a regex is much cheaper than creating a JSON parser per row.
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_SIMPLE_POINT_PATTERN = rf'\A\{{"type": ?"Point", ?"coordinates": ?\[({_NUMBER}(?:, ?{_NUMBER}){{0,2}})\]\}}\z'

# Matches a single- or double-quoted string, the text between strings, or an unterminated quote.
_TOKEN_PATTERN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++|['"]"""

# Python literals and their JSON equivalents. JSON cannot represent NaN or infinity, so they become null.
_LITERAL_REPLACEMENTS = {
    r"\b(None|nan)\b|-?\binf\b": "null",
    r"\bTrue\b": "true",
    r"\bFalse\b": "false",
}

# Escape sequences that differ between Python and JSON strings. Each pattern skips escaped backslashes.
_UNESCAPED = r"(?<!\\)((?:\\\\)*+)"
_ESCAPE_REPLACEMENTS = {
    _UNESCAPED + r"\\'": "$1'",
    _UNESCAPED + '"': r'$1\\"',
    _UNESCAPED + r"\\x": r"$1\\u00",
}


def with_parsed_geometry(df: DataFrame) -> DataFrame:
    """Parse the `geometry` column and add `geometry_state`, `geometry_json` and the three coordinate columns.

    The state is `missing` for null or the string `None`, `ok` for exactly one complete JSON object or Python dict,
    and `broken` otherwise. Missing or non-numeric coordinates are null.
    """
    geometry = col("geometry")
    json_df = df.withColumn("geometry_json", python_repr_to_json(geometry))
    matched_df = json_df.withColumn(
        "_numbers", regexp_extract("geometry_json", _SIMPLE_POINT_PATTERN, 1)
    )
    is_simple_point = col("_numbers") != ""
    parsed_df = with_json_object(
        matched_df,
        when(~is_simple_point, col("geometry_json")),
        "struct<coordinates: array<variant>>",
    )

    def extract_coordinate(index: int) -> Column:
        json_value = expr(as_type(f"get(document.coordinates, {index})", DoubleType()))
        return when(
            is_simple_point, get(split("_numbers", ","), index).cast("double")
        ).otherwise(json_value)

    is_valid = is_simple_point | col("document").isNotNull()
    state = (
        when(geometry.isNull() | (geometry == "None"), "missing")
        .when(is_valid, "ok")
        .otherwise("broken")
    )
    coordinates = {
        name: extract_coordinate(index) for index, name in enumerate(COORDINATES)
    }
    return parsed_df.withColumns(
        {
            "geometry_state": state,
            "geometry_json": when(is_valid, col("geometry_json")),
            **coordinates,
        }
    ).drop("_numbers", "well_formed", "document")


def python_repr_to_json(text: Column) -> Column:
    """Convert a Python repr string to JSON. Valid JSON is unchanged, and malformed input stays malformed."""
    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    has_mixed_quotes = text.contains("'") & text.contains('"')
    needs_tokenizing = reduce(
        or_,
        map(text.contains, ("\\", "None", "True", "False", "nan", "inf")),
        has_mixed_quotes,
    )
    return when(
        needs_tokenizing, array_join(transform(tokens, _token_to_json), "")
    ).otherwise(replace(text, lit("'"), lit('"')))


def _token_to_json(token: Column) -> Column:
    is_string = (length(token) > 1) & (token.startswith("'") | token.startswith('"'))
    content = _replace_all(substring(token, 2, length(token) - 2), _ESCAPE_REPLACEMENTS)
    return when(is_string, concat(lit('"'), content, lit('"'))).otherwise(
        _replace_all(token, _LITERAL_REPLACEMENTS)
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for pattern, replacement in replacements.items():
        text = regexp_replace(text, pattern, replacement)
    return text
