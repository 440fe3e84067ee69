"""Running aggregates, lag and lead over ordered groups of any size.

A window function sorts each group in a single task. When a group is too large for that, the rows are range
partitioned, each partition is windowed independently, and a few summary rows carry state across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tremorlake.functions.values import ColumnOrName, as_column
from tremorlake.scratch import materialize
from tremorlake.session import shuffle_partitions

# Groups with at most this many rows are never worth splitting across partitions.
SMALL_GROUP_ROWS = 100_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per range partition and combined across partitions."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> WindowFunction:
    """Sum `value` over the preceding rows; 0 for the first row."""
    return WindowFunction(
        as_column(value),
        over=lambda column, window: F.sum(column).over(_preceding_rows(window)),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def rows_before() -> WindowFunction:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: ColumnOrName) -> WindowFunction:
    """Take the maximum `value` over the preceding rows; null for the first row."""
    return WindowFunction(
        as_column(value),
        over=lambda column, window: F.max(column).over(_preceding_rows(window)),
        summarize=lambda column, _: F.max(column),
        combine=greatest,
    )


def lag_value(value: ColumnOrName) -> WindowFunction:
    """Take `value` from the previous row; null for the first row."""
    return _offset_function(value, lag, max_by)


def lead_value(value: ColumnOrName) -> WindowFunction:
    """Take `value` from the next row; null for the last row."""
    return _offset_function(value, lead, min_by)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    drawn_from: DataFrame | None = None,
    **columns: WindowFunction,
) -> DataFrame:
    """Add window `columns`, partitioned by `keys` and sorted ascending by `order_by`, which must have no ties.

    Group sizes are checked for skew first. If `df` is an expensive subset of another DataFrame, pass that one as
    `drawn_from`: its groups are at least as large and are checked instead, so `df` is not computed just for the check.
    """
    if _has_skewed_group(df if drawn_from is None else drawn_from, keys):
        return _compute_windows_by_range(df, keys, order_by, columns)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: spec.combine(spec.over(spec.value, window), lit(None))
            for name, spec in columns.items()
        }
    )


def _has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds both `SMALL_GROUP_ROWS` and the average rows per shuffle partition."""
    max_group_rows, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return bool(total_rows) and max_group_rows > max(
        SMALL_GROUP_ROWS, total_rows / shuffle_partitions(df.sparkSession)
    )


def _compute_windows_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, WindowFunction],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every later pass the same partitions.
    ranged_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    ranged_df = ranged_df.withColumn("_group", struct(*keys))
    join_keys = ["_range", "_group"]

    # Only the first and last group of a partition can span a boundary, so at most two rows per task are broadcast.
    boundary_groups = array_distinct(array(F.min("_group"), F.max("_group")))
    boundary_df = ranged_df.groupBy("_range").agg(
        explode(boundary_groups).alias("_group")
    )
    summary_df = (
        ranged_df.join(broadcast(boundary_df), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            *[
                spec.summarize(spec.value, struct(*order_by)).alias(name)
                for name, spec in columns.items()
            ]
        )
    )
    cross_range_window = Window.partitionBy("_group").orderBy("_range")
    carry = struct(
        *[
            spec.over(col(name), cross_range_window).alias(name)
            for name, spec in columns.items()
        ]
    )

    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    return (
        ranged_df.withColumns(
            {
                name: spec.over(spec.value, local_window)
                for name, spec in columns.items()
            }
        )
        .join(
            broadcast(summary_df.select(*join_keys, carry.alias("_carried"))),
            join_keys,
            "left",
        )
        .withColumns(
            {
                name: spec.combine(col(name), col("_carried")[name])
                for name, spec in columns.items()
            }
        )
        .drop(*join_keys, "_carried")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_function(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> WindowFunction:
    # The struct distinguishes an adjacent row with a null value from one that is in another partition.
    return WindowFunction(
        struct(as_column(value).alias("value")),
        over=lambda column, window: offset_fn(column).over(window),
        summarize=boundary_agg,
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )
