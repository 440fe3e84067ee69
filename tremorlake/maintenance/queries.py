"""Predefined maintenance jobs. Each takes a session and a data directory, and modifies only its own working copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tremorlake.functions.geometry_text import COORDINATES
from tremorlake.functions.times import (
    DAY_MS,
    HOUR_PARTITION_COLUMNS,
    format_date_column,
    with_hour_partitions,
    instant,
)
from tremorlake.functions.values import replace_nan_with_null
from tremorlake.inputs import (
    read_input,
    read_responses,
    read_versions,
    create_working_lake,
)
from tremorlake.maintenance.compaction import compact, files_per_partition
from tremorlake.maintenance.duplicates import remove_duplicates
from tremorlake.maintenance.geometry import migrate_geometry
from tremorlake.maintenance.repair import (
    move_misfiled_rows,
    reconcile,
    repair_lost_hours,
)
from tremorlake.maintenance.replay import replay_quarantine
from tremorlake.maintenance.retention import select_retained_entries, trim_run_log
from tremorlake.maintenance.upsert import merge_events
from tremorlake.plans.backfill import list_days_with_rows
from tremorlake.plans.quarantine import set_aside
from tremorlake.sources.extract import extract_events
from tremorlake.sources.feed import (
    current_events,
    event_versions,
    payload_columns,
    meets_min_magnitude,
)
from tremorlake.sources.request import TimeWindow
from tremorlake.tables.lake import Lake

RUN_AT = instant("2024-01-06T06:00:00")
FIRST_DAY = instant("2023-12-27")


def events_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new, revised and withdrawn events into the stored table, and return the result."""
    table = create_working_lake(spark, data_dir, "stored_events").hourly_table()
    feed = read_input(spark, data_dir, "event_feed")
    merge_events(table, event_versions(feed), payload_columns(feed), RUN_AT)
    return replace_nan_with_null(
        table.read().select(
            "id",
            "time",
            "updated",
            "mag",
            "status",
            *HOUR_PARTITION_COLUMNS,
            "extracted_at"
        )
    )


def stored_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored table, and return each event with the number of duplicates removed."""
    table = create_working_lake(spark, data_dir, "stored_events").hourly_table()
    removed_counts = remove_duplicates(table)
    deduplicated = table.read().select(
        "id", "time", "updated", *HOUR_PARTITION_COLUMNS, "extracted_at"
    )
    return deduplicated.join(removed_counts, "id", "left").fillna({"n_removed": 0})


def source_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, duplicated and stale events in the stored table, and events missing from its complete hours."""
    complete_hours = TimeWindow(FIRST_DAY, instant("2024-01-04T09:00:00") - 1)
    stored = read_input(spark, data_dir, "stored_events")
    return reconcile(
        read_versions(spark, data_dir),
        stored,
        complete_hours.holds("time") & meets_min_magnitude(),
    )


def lost_hours_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the hourly partitions with missing events, and report on each."""
    table = create_working_lake(spark, data_dir, "stored_events").hourly_table()
    feed = read_input(spark, data_dir, "event_feed")
    loaded_hours = TimeWindow(FIRST_DAY, instant("2024-01-04T10:00:00") - 1)
    expected = current_events(
        event_versions(feed),
        payload_columns(feed),
        loaded_hours.holds("time") & meets_min_magnitude(),
    )
    return repair_lost_hours(table, expected, RUN_AT)


def legacy_geometry_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy geometry to JSON and numeric coordinates, and return the migrated events."""
    lake = Lake.in_scratch(spark)
    table = lake.hourly_table()
    migrate_geometry(
        read_input(spark, data_dir, "stored_events"),
        table,
        lake.quarantine("broken_geometry"),
    )
    return table.read().select(
        "id",
        "time",
        "geometry_state",
        col("geometry").alias("geometry_json"),
        *COORDINATES
    )


def misfiled_rows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move stored events to the partition matching their event time, and report on each affected partition."""
    return move_misfiled_rows(
        create_working_lake(spark, data_dir, "stored_events").hourly_table()
    )


def hour_partition_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed in batches by publication date, compact the table, and report on each hourly partition."""
    table = Lake.in_scratch(spark).hourly_table()
    feed = read_input(spark, data_dir, "event_feed")
    versions_with_time = event_versions(feed).filter(col("time").isNotNull())
    messages = with_hour_partitions(
        versions_with_time.select("message_id", "published_at", *payload_columns(feed))
    )
    table.create_if_absent(messages.schema)
    for day in list_days_with_rows(messages, "published_at"):
        table.append(
            messages.filter(TimeWindow(day, day + DAY_MS - 1).holds("published_at"))
        )

    hour_keys = list(HOUR_PARTITION_COLUMNS)
    files_before = compact(table).select(
        *hour_keys, col("n_files").alias("files_before")
    )
    files_after = files_per_partition(table).select(
        *hour_keys, col("n_files").alias("files_after")
    )
    row_stats = (
        table.read()
        .groupBy(*hour_keys)
        .agg(
            count_distinct(format_date_column("published_at"))
            .cast("int")
            .alias("n_appends"),
            count("*").alias("n_rows"),
            count_distinct("message_id").alias("n_messages"),
        )
    )
    return row_stats.join(files_before, hour_keys).join(files_after, hour_keys)


def run_audit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention to the run log, and return each remaining entry with its retention reason."""
    now_ms = instant("2023-12-27T06:00:00")
    run_log = create_working_lake(spark, data_dir, "run_audit").run_log
    trim_run_log(run_log, now_ms)
    return select_retained_entries(run_log.read(), now_ms).drop(
        "operation", "row_count"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the features without an integer time, replay them into the stored table, and report on each."""
    lake = create_working_lake(spark, data_dir, "stored_events")
    with extract_events(read_responses(spark, data_dir)) as extraction:
        set_aside(lake, extraction)
    return replay_quarantine(lake)
