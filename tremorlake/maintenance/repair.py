"""Reconciliation and repair of stored events against their source."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, struct, when

from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    HOUR_PARTITION_SCHEMA,
    with_hour_partitions,
    derive_hour_partitions,
)
from tremorlake.functions.values import is_true, nan_to_null
from tremorlake.outcomes import REPAIR
from tremorlake.scratch import materialize, staged
from tremorlake.sources.feed import current_events
from tremorlake.tables.partitions import Partition, collect_partitions
from tremorlake.tables.table import Table

_HOUR_KEYS = list(HOUR_PARTITION_COLUMNS)


def reconcile(versions: DataFrame, stored: DataFrame, is_expected: Column) -> DataFrame:
    """Return one row per id that is `missing` from the table, `unknown` to the source, `duplicated` or `stale`.

    `is_expected` selects the current events that the table should contain.
    A row is stale if its `time`, `updated` or `mag` differs from the source.
    """
    compared_values = struct("time", "updated", nan_to_null("mag").alias("mag"))
    source_versions = versions.withColumns(
        {"expected": is_true(is_expected), "source": compared_values}
    )
    stored_by_id = (
        stored.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            count("*").alias("n_stored"),
            F.max("updated").alias("stored_updated"),
            F.max(compared_values).alias("stored"),
        )
    )
    finding = (
        when(col("n_stored").isNull(), when(col("expected"), "missing"))
        .when(col("source").isNull(), "unknown")
        .when(col("n_stored") > 1, "duplicated")
        .when(col("source") != col("stored"), "stale")
    )
    return (
        current_events(source_versions, ["expected", "source"])
        .join(stored_by_id, "id", "full")
        .select(
            "id",
            finding.alias("finding"),
            coalesce("n_stored", lit(0)).alias("n_stored"),
            col("source.updated").alias("source_updated"),
            "stored_updated",
        )
        .filter(col("finding").isNotNull())
    )


def repair_lost_hours(table: Table, expected: DataFrame, run_at: int) -> DataFrame:
    """Fully reload only the hourly partitions that are missing any of the `expected` events.

    Returns the missing event count and the row counts before and after for each reloaded partition.
    """
    table.recover()
    with staged(with_hour_partitions(expected, run_at)) as events:
        stored = table.read_as(
            f"id string, {HOUR_PARTITION_SCHEMA}",
            collect_partitions(events, _HOUR_KEYS),
        )
        missing = events.join(stored.distinct(), ["id", *_HOUR_KEYS], "left_anti")
        incomplete_hours = materialize(
            _count_rows_per_hour(missing, "n_missing").join(
                _count_rows_per_hour(stored, "rows_before"), _HOUR_KEYS, "left"
            )
        )
        write_result = table.replace_partitions(
            events.join(incomplete_hours, _HOUR_KEYS, "left_semi")
        )
    return _with_rows_after(incomplete_hours, table, write_result.partitions)


def move_misfiled_rows(table: Table) -> DataFrame:
    """Move each row to the hourly partition matching its event time. Rows with a null time are not moved.

    Returns `rows_before`, `moved_out`, `moved_in` and `rows_after` for each affected partition.
    """
    has_time = col("time").isNotNull()
    corrected_columns = {
        name: when(has_time, value).otherwise(col(name))
        for name, value in derive_hour_partitions("time").items()
    }
    source = struct(*_HOUR_KEYS)
    target = struct(*[value.alias(name) for name, value in corrected_columns.items()])
    source_target_counts = (
        table.read_for_update()
        .groupBy(source.alias("source"), target.alias("target"))
        .count()
    )

    n_moved = when(col("source") != col("target"), col("count")).otherwise(0)
    zero = lit(0).cast("bigint")
    stacked_counts = stack(
        lit(2), "source", "count", n_moved, zero, "target", zero, zero, n_moved
    )
    metric_columns = ("rows_before", "moved_out", "moved_in")
    affected_hours = materialize(
        source_target_counts.select(stacked_counts.alias("hour", *metric_columns))
        .select("hour.*", *metric_columns)
        .groupBy(*_HOUR_KEYS)
        .agg(*[F.sum(name).alias(name) for name in metric_columns])
        .filter(col("moved_out") + col("moved_in") > 0)
    )
    partitions = collect_partitions(affected_hours, _HOUR_KEYS)
    table.rewrite_partitions(
        partitions, lambda df: df.withColumns(corrected_columns), operation=REPAIR
    )
    return _with_rows_after(affected_hours, table, partitions)


def _count_rows_per_hour(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*_HOUR_KEYS).agg(count("*").alias(count_column))


def _with_rows_after(
    report: DataFrame, table: Table, partitions: Collection[Partition]
) -> DataFrame:
    return report.join(
        _count_rows_per_hour(
            table.read_as(HOUR_PARTITION_SCHEMA, partitions), "rows_after"
        ),
        _HOUR_KEYS,
        "left",
    ).fillna(0)
