"""Profile missing values in a batch, and drop empty columns and rows.

Null and NaN count as missing. Empty strings and zero do not.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr

from tremorlake.functions.values import nan_to_null_sql

# Retained even when all null in a batch, so that every events table has the column.
PROTECTED_COLUMNS = ("geometry",)


def non_null_counts(df: DataFrame) -> Column:
    """Build an aggregate that counts the non-missing values in each column of `df`, as an array in column order."""
    return array(*[expr(f"count({nan_to_null_sql(field)})") for field in df.schema])


def profile_columns(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the non-missing count per column, computed in a single pass."""
    n_rows, counts = df.agg(count("*"), non_null_counts(df)).first()
    return n_rows, dict(zip(df.columns, counts, strict=True))


def drop_empty_columns(
    df: DataFrame,
    column_counts: Mapping[str, int] | None = None,
    keep: Collection[str] = PROTECTED_COLUMNS,
) -> DataFrame:
    """Drop columns whose values are all missing, except `keep`. Pass `column_counts` if `df` is already profiled."""
    if column_counts is None:
        _, column_counts = profile_columns(df)
    return df.drop(
        *[name for name in df.columns if not column_counts[name] and name not in keep]
    )


def drop_empty_rows(
    df: DataFrame, payload_columns: Sequence[str], count_as: str = "n_filled"
) -> DataFrame:
    """Drop rows whose `payload_columns` are all missing, and add each row's non-missing count as `count_as`."""
    count_sql = " + ".join(
        f"int({nan_to_null_sql(df.schema[name])} IS NOT NULL)"
        for name in payload_columns
    )
    return df.withColumn(count_as, expr(count_sql)).filter(col(count_as) > 0)
