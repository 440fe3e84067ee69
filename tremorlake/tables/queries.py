"""Predefined queries that write tables and read them back. Each takes a SparkSession and a data directory."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, array_size, col

from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    with_hour_partitions,
    instant,
)
from tremorlake.functions.values import replace_nan_with_null
from tremorlake.inputs import read_input, read_versions, create_working_lake
from tremorlake.maintenance.compaction import compact
from tremorlake.maintenance.repair import move_misfiled_rows
from tremorlake.session import create_local_dataframe
from tremorlake.sources.feed import (
    current_events,
    event_versions,
    payload_columns,
    meets_min_magnitude,
)
from tremorlake.tables.export import export_geojson, read_export
from tremorlake.tables.lake import EVENTS, Lake
from tremorlake.tables.preview import preview_replacement, get_rows_lost_by_replacement
from tremorlake.tables.summary import SUMMARY_SCHEMA, summarize_table, summarize_tables
from tremorlake.tables.table import Table

RUN_AT = instant("2024-01-06T06:00:00")


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table state after each step: check existence, create, retry create, append and retry create."""
    events = read_input(spark, data_dir, "stored_events")
    other_schema = read_input(spark, data_dir, "stored_contributors").schema
    lake = Lake.in_scratch(spark)
    table = lake.hourly_table()
    unpartitioned_table = lake.table(EVENTS, partition_by=[])
    steps = (
        table.exists,
        lambda: table.create_if_absent(events.schema),
        lambda: unpartitioned_table.create_if_absent(other_schema),
        lambda: table.append(events),
        lambda: unpartitioned_table.create_if_absent(other_schema),
    )
    states = []
    for step_no, step in enumerate(steps, start=1):
        step()
        states.append((step_no, *_get_table_state(Table(spark, table.path))))
    schema = "step_no int, table_exists boolean, n_rows bigint, column_names string, partition_columns string"
    return create_local_dataframe(spark, states, schema)


def overwrite_with_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table's data and schema with a narrower batch of events from 2024 onward."""
    table = create_working_lake(spark, data_dir, "stored_events").hourly_table()
    table.overwrite(
        _read_events_since(
            spark, data_dir, "2024-01-01", ["time", "updated", "mag", "alert"]
        )
    )
    return table.read()


def append_with_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every feed message with an event time to the table, merging the feed and table schemas."""
    table = create_working_lake(spark, data_dir, "stored_events").hourly_table()
    feed = read_input(spark, data_dir, "event_feed")
    batch = (
        event_versions(feed)
        .filter(col("time").isNotNull())
        .select(*payload_columns(feed))
    )
    table.append(with_hour_partitions(batch, RUN_AT))
    return replace_nan_with_null(
        table.read().select(
            "id",
            "time",
            "mag",
            "alert",
            "rms",
            "dmin",
            *HOUR_PARTITION_COLUMNS,
            "extracted_at",
        )
    )


def delete_then_insert(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "felt > 0 OR partition_year = '2023'",
) -> DataFrame:
    """Delete stored events matching `predicate`, then insert events from 2024 onward that have felt reports."""
    table = create_working_lake(spark, data_dir, "stored_events").hourly_table()
    feed = read_input(spark, data_dir, "event_feed")
    insert_filter = col("felt").isNotNull() & (col("time") >= instant("2024-01-01"))
    batch = current_events(event_versions(feed), payload_columns(feed), insert_filter)
    table.delete_then_insert(predicate, with_hour_partitions(batch, RUN_AT))
    return table.read().select(
        "id", "time", "felt", "alert", *HOUR_PARTITION_COLUMNS, "extracted_at"
    )


def hour_replacement_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which hourly partitions a reload from 2024-01-02 would create, replace or keep."""
    batch = _read_events_since(spark, data_dir, "2024-01-02", ["time"])
    return preview_replacement(read_input(spark, data_dir, "stored_events"), batch)


def hour_replacement_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that a reload from 2024-01-02 would delete without reinserting."""
    batch = _read_events_since(spark, data_dir, "2024-01-02", ["time"])
    lost_df = get_rows_lost_by_replacement(
        read_input(spark, data_dir, "stored_events"), batch
    )
    return replace_nan_with_null(
        lost_df.select(
            "id", "time", "updated", "mag", *HOUR_PARTITION_COLUMNS, "extracted_at"
        )
    )


def partition_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored events by hour and read a twelve-hour range spanning the year boundary."""
    table = create_working_lake(spark, data_dir, "stored_events").hourly_table()
    df = table.read_range(("2023", "12", "31", "18"), ("2024", "01", "01", "05"))
    return df.select(
        "id", "geometry", "time", "place", *HOUR_PARTITION_COLUMNS, "extracted_at"
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, partitioning, version, last operation and cursor of the three bronze tables."""
    tables = {
        name: read_input(spark, data_dir, f"stored_{name}")
        for name in (EVENTS, "catalogs", "contributors")
    }
    return summarize_tables(
        tables,
        {EVENTS: HOUR_PARTITION_COLUMNS},
        read_input(spark, data_dir, "run_audit"),
    )


def table_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every write operation, plus one rejected write, and summarize the table from storage after each step."""
    stored = read_input(spark, data_dir, "stored_events")
    feed = read_input(spark, data_dir, "event_feed")
    messages = with_hour_partitions(
        event_versions(feed).select(*payload_columns(feed)), RUN_AT
    )
    is_recent = col("time") >= instant("2024-01-04")
    table = Lake.in_scratch(spark).hourly_table()

    def overwrite_without_partition_values() -> None:
        with suppress(ValueError):
            table.overwrite(stored.drop(*HOUR_PARTITION_COLUMNS))

    steps = (
        lambda: table.create_if_absent(stored.schema),
        lambda: table.append(stored),
        lambda: move_misfiled_rows(table),
        lambda: table.replace_partitions(messages.filter(is_recent)),
        lambda: table.delete_then_insert(
            "status = 'automatic'", messages.filter(~is_recent)
        ),
        lambda: compact(table),
        overwrite_without_partition_values,
        lambda: table.overwrite(stored),
    )
    summaries = []
    for step_no, step in enumerate(steps, start=1):
        step()
        summaries.append((step_no, *summarize_table(Table(spark, table.path))))
    history = create_local_dataframe(spark, summaries, f"step_no int, {SUMMARY_SCHEMA}")
    return history.select(
        "step_no", "table_version", "last_operation", "n_rows", "n_partitions"
    )


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored events as paginated GeoJSON, then read back and summarize each page."""
    path = Lake.in_scratch(spark).path("export", EVENTS)
    export_geojson(read_input(spark, data_dir, "stored_events"), path)
    event_times = col("features.properties.time")
    return read_export(spark, path, "time: bigint").select(
        *HOUR_PARTITION_COLUMNS,
        col("metadata.page").alias("page_no"),
        array_size("features").cast("bigint").alias("n_features"),
        array_max(event_times).alias("newest_time"),
        array_min(event_times).alias("oldest_time"),
    )


def _read_events_since(
    spark: SparkSession, data_dir: str, start_date: str, columns: Sequence[str]
) -> DataFrame:
    is_recent = col("time") >= instant(start_date)
    return with_hour_partitions(
        current_events(
            read_versions(spark, data_dir), columns, is_recent & meets_min_magnitude()
        )
    )


def _get_table_state(table: Table) -> tuple:
    definition = table.definition()
    if definition is None:
        return False, None, None, None
    return (
        True,
        table.read().count(),
        ",".join(sorted(definition.schema.names)),
        ",".join(definition.partition_by),
    )
