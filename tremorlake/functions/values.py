"""Helpers for column references and null handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, expr, isnan, split, when
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string to the top-level column with that exact name."""
    return expr(quoted(value)) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark otherwise treats NaN as non-null and sorts it above every number."""
    value = as_column(value)
    return when(~isnan(value), value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(value)
    return when(F.abs(value) < float("inf"), value)


def nan_to_null_sql(field: StructField, parent: str | None = None) -> str:
    """Return SQL for a column, or a field of the struct `parent`, replacing NaN with null for floating-point types.

    Building expressions as SQL strings saves thousands of JVM calls when applied to every column of a wide DataFrame.
    """
    column_ref = (
        quoted(field.name)
        if parent is None
        else f"{quoted(parent)}.{quoted(field.name)}"
    )
    return (
        f"nanvl({column_ref}, NULL)"
        if isinstance(field.dataType, DoubleType | FloatType)
        else column_ref
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every top-level column."""
    return df.selectExpr(
        [f"{nan_to_null_sql(field)} AS {quoted(field.name)}" for field in df.schema]
    )


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_newer(version: ColumnOrName, other: ColumnOrName) -> Column:
    """Check whether `version` is strictly greater than `other`, treating null as the lowest version."""
    version = as_column(version)
    other = as_column(other)
    return version.isNotNull() & (other.isNull() | (version > other))


def split_comma_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string such as `,a,b,`, dropping empty items."""
    return array_remove(split(as_column(text), ","), "")
