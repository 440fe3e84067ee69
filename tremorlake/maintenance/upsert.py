"""Upsert of event versions into the stored table by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct, when

from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    HOUR_PARTITION_SCHEMA,
    with_hour_partitions,
)
from tremorlake.functions.values import is_newer
from tremorlake.scratch import staged
from tremorlake.sources.feed import current_events, is_withdrawn, meets_min_magnitude
from tremorlake.sources.request import MIN_MAGNITUDE
from tremorlake.tables.partitions import collect_partitions
from tremorlake.tables.table import Table


def merge_events(
    table: Table,
    versions: DataFrame,
    columns: Sequence[str],
    run_at: int,
    min_magnitude: float = MIN_MAGNITUDE,
) -> None:
    """Upsert each event's latest version with a non-null time, if it is newer than all stored rows for that id.

    The id's existing rows are deleted from every partition. The new version is then inserted with `columns`,
    unless it withdraws the event or falls below `min_magnitude`. The merge is idempotent.
    """
    table.recover()
    stored_by_id = (
        table.read_as(f"id string, updated bigint, {HOUR_PARTITION_SCHEMA}")
        .dropna(subset="id")
        .groupBy("id")
    )
    # Collect each id's partitions here to avoid a second full table scan.
    hour_partition = struct(*HOUR_PARTITION_COLUMNS)
    existing = stored_by_id.agg(
        F.max("updated").alias("_stored_updated"),
        collect_set(hour_partition).alias("_hours"),
    )
    changes = current_events(versions.filter(col("time").isNotNull()), columns).join(
        existing, "id", "left"
    )
    should_insert = meets_min_magnitude(min_magnitude) & ~is_withdrawn()
    is_stored = col("_hours").isNotNull()
    should_apply = when(is_stored, is_newer("updated", "_stored_updated")).otherwise(
        should_insert
    )
    with staged(changes.filter(should_apply).drop("_stored_updated")) as staged_changes:
        inserts = with_hour_partitions(
            staged_changes.filter(should_insert).drop("_hours"), run_at
        )
        affected_partitions = collect_partitions(
            staged_changes.select(inline("_hours")).union(
                inserts.select(*HOUR_PARTITION_COLUMNS)
            ),
            HOUR_PARTITION_COLUMNS,
        )
        table.replace_keys(
            staged_changes.filter(is_stored).select("id"),
            inserts,
            within=affected_partitions,
        )
