"""Helpers for epoch-millisecond timestamps and their UTC calendar fields.

The column expressions use only arithmetic and dates, so they are independent of the session time zone. They accept any
64-bit value, including values outside the range of Spark timestamps and dates.
"""

from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    extract,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    try_add,
    try_multiply,
    unix_date,
    unix_millis,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from tremorlake.functions.values import ColumnOrName, as_column, quoted

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

HOUR_PARTITION_COLUMNS = (
    "partition_year",
    "partition_month",
    "partition_day",
    "partition_hour",
)
HOUR_PARTITION_SCHEMA = ", ".join(f"{name} string" for name in HOUR_PARTITION_COLUMNS)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MILLISECOND = timedelta(milliseconds=1)
_LEAST, _GREATEST = -(2**63), 2**63 - 1
# The Gregorian calendar repeats after this many days and years.
_CYCLE_DAYS, _CYCLE_YEARS = 146_097, 400
_UTC_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)


def instant(text: str) -> int:
    """Parse an ISO date or timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - _EPOCH) // _MILLISECOND


def now() -> int:
    """Return the current time in epoch milliseconds."""
    return (datetime.now(UTC) - _EPOCH) // _MILLISECOND


def format_millis(millis: int) -> str:
    """Format epoch milliseconds as UTC `YYYY-MM-DDTHH:MM:SS`, dropping fractional seconds."""
    return (
        (_EPOCH + millis * _MILLISECOND)
        .replace(tzinfo=None)
        .isoformat(timespec="seconds")
    )


def as_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null on overflow (about 292,000 years either side of 1970)."""
    return timestamp_micros(try_multiply(as_column(millis), lit(1_000)))


def parse_utc_millis(text: Column) -> Column:
    """Parse a `YYYY-MM-DDTHH:MM:SSZ` string to epoch milliseconds, returning null for any other input."""
    day_start_ms = (
        unix_date(text.substr(1, 10).try_cast("date")).cast("bigint") * DAY_MS
    )
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        day_start_ms + hour * HOUR_MS + minute * MINUTE_MS + second * SECOND_MS,
    )


def shift_millis(millis: ColumnOrName, offset_ms: int) -> Column:
    """Add an offset to epoch milliseconds, clamping the result to the 64-bit range."""
    millis = as_column(millis)
    limit = _GREATEST if offset_ms > 0 else _LEAST
    return when(
        millis.isNotNull(), coalesce(try_add(millis, lit(offset_ms)), lit(limit))
    )


def floor_to(millis: ColumnOrName, step_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of `step_ms`, including values before 1970."""
    millis = as_column(millis)
    return when(millis < _LEAST + -_LEAST % step_ms, _LEAST).otherwise(
        millis - pmod(millis, lit(step_ms))
    )


def format_date_column(col_name: str) -> Column:
    """Format an epoch-millisecond column as UTC `YYYY-MM-DD`."""
    return expr(_day(col_name))


def format_timestamp_column(col_name: str) -> Column:
    """Format an epoch-millisecond column as UTC `YYYY-MM-DDTHH:MM:SS`, dropping fractional seconds."""
    hour, minute, second = (
        _format_time_field(col_name, *units)
        for units in pairwise((DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS))
    )
    return expr(f"concat({_day(col_name)}, 'T', {hour}, ':', {minute}, ':', {second})")


def derive_hour_partitions(col_name: str) -> dict[str, Column]:
    """Derive zero-padded UTC year, month, day and hour partition values from an epoch-millisecond column."""
    month, day = (
        f"lpad(string({field}({_date_in_cycle(col_name)})), 2, '0')"
        for field in ("month", "day")
    )
    expressions = (
        _year(col_name),
        month,
        day,
        _format_time_field(col_name, DAY_MS, HOUR_MS),
    )
    return dict(zip(HOUR_PARTITION_COLUMNS, map(expr, expressions), strict=True))


def with_hour_partitions(df: DataFrame, run_at: int | None = None) -> DataFrame:
    """Add the partition columns derived from `time`, plus `extracted_at` if `run_at` is given."""
    audit_columns = (
        {} if run_at is None else {"extracted_at": lit(format_millis(run_at))}
    )
    return df.withColumns({**derive_hour_partitions("time"), **audit_columns})


def epoch_millis(df: DataFrame, col_name: str) -> Column:
    """Convert a time column to epoch milliseconds, rounding down. TIMESTAMP_NTZ values are treated as UTC."""
    value = as_column(col_name)
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return unix_millis(value)
    if isinstance(data_type, TimestampNTZType):
        return (
            unix_date(value.cast("date")).cast("bigint") * DAY_MS
            + F.hour(value) * HOUR_MS
            + F.minute(value) * MINUTE_MS
            + floor(extract(lit("SECOND"), value) * SECOND_MS).cast("bigint")
        )
    return value.try_cast("bigint")


def time_literal(millis: int, data_type: DataType) -> Column:
    """Convert epoch milliseconds to a literal matching a time column's type, allowing predicate pushdown."""
    if isinstance(data_type, TimestampType):
        return timestamp_millis(lit(millis))
    if isinstance(data_type, TimestampNTZType):
        return expr(
            f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL {millis:d} MILLISECONDS"
        )
    return lit(millis)


def _floor_div(col_name: str, divisor: int) -> str:
    return (
        f"({quoted(col_name)} div {divisor} - int({quoted(col_name)} % {divisor} < 0))"
    )


def _date_in_cycle(col_name: str) -> str:
    """Return SQL for the equivalent date in the 400-year Gregorian cycle starting in 1970."""
    return f"date_from_unix_date(int(pmod({quoted(col_name)}, {_CYCLE_DAYS * DAY_MS}) div {DAY_MS}))"


def _year(col_name: str) -> str:
    year = f"string(year({_date_in_cycle(col_name)}) + {_CYCLE_YEARS} * {_floor_div(col_name, _CYCLE_DAYS * DAY_MS)})"
    year_0_ms = instant("0400-01-01") - _CYCLE_DAYS * DAY_MS
    year_1000_ms = instant("1000-01-01")
    needs_padding = (
        f"{quoted(col_name)} >= {year_0_ms} AND {quoted(col_name)} < {year_1000_ms}"
    )
    return f"if({needs_padding}, lpad({year}, 4, '0'), {year})"


def _day(col_name: str) -> str:
    return (
        f"concat({_year(col_name)}, substring(string({_date_in_cycle(col_name)}), 5))"
    )


def _format_time_field(col_name: str, period_ms: int, unit_ms: int) -> str:
    return f"lpad(string(pmod({quoted(col_name)}, {period_ms}) div {unit_ms}), 2, '0')"
