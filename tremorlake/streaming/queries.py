"""Predefined streaming queries. Each replays input tables in several batches, restarting between batches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    HOUR_PARTITION_SCHEMA,
    instant,
)
from tremorlake.inputs import (
    read_input,
    read_responses,
    read_versions,
    read_recorded_areas,
    create_recorded_service,
    create_working_lake,
)
from tremorlake.plans.areas import AreaLoad
from tremorlake.sources.feed import event_versions, payload_columns
from tremorlake.sources.responses import LOOKUP_SPECS
from tremorlake.streaming import ingest, monitors
from tremorlake.streaming.polling import poll_service
from tremorlake.streaming.replay import StreamReplay
from tremorlake.streaming.runner import run_available_now
from tremorlake.tables.lake import Lake

POLL_CLOCKS = tuple(
    map(instant, ("2024-01-04T22:00", "2024-01-05T16:00", "2024-01-06T04:00"))
)


def stream_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed and return the events table. Revisions replace older versions; replays are no-ops."""
    lake = Lake.in_scratch(spark)
    feed = read_input(spark, data_dir, "event_feed")
    replay = StreamReplay(lake)
    versions = event_versions(replay.stream("event_feed", feed, "published_at"))
    replay.run(
        ingest.upsert_events(versions, lake, ["message_id", *payload_columns(feed)])
    )
    schema = "id string, message_id bigint, time bigint, updated bigint, mag double, status string"
    return lake.hourly_table().read_as(f"{schema}, {HOUR_PARTITION_SCHEMA}")


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and append responses as they arrive, then aggregate the resulting table by hour."""
    lake = Lake.in_scratch(spark)
    replay = StreamReplay(lake)
    replay.run(ingest.ingest_responses(_response_stream(replay, spark, data_dir), lake))
    events = lake.hourly_table().read_as(
        f"response_id bigint, time bigint, mag double, {HOUR_PARTITION_SCHEMA}"
    )
    return events.groupBy(*HOUR_PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"),
        count_distinct("response_id").alias("n_responses"),
        F.max("mag").alias("max_mag"),
        F.max("time").alias("last_value"),
    )


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and return one row per event version."""
    lake = Lake.in_scratch(spark)
    replay = StreamReplay(lake)
    table = lake.table("event_versions")
    versions = _version_stream(replay, spark, data_dir, "id", "updated", "time", "mag")
    replay.run(ingest.append_deduplicated_versions(versions, table))
    return table.read_as(
        "id string, updated bigint, message_id bigint, time bigint, mag double"
    )


def stream_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of both lookup tables after streaming all responses."""
    lake = Lake.in_scratch(spark)
    replay = StreamReplay(lake)
    replay.run(ingest.refresh_lookups(_response_stream(replay, spark, data_dir), lake))
    lookups = [
        lake.table(spec.entity)
        .read_as(f"entry_no int, {spec.column} string, response_id bigint")
        .selectExpr(
            f"'{spec.entity}' AS endpoint",
            "entry_no",
            f"{spec.column} AS entry_name",
            "response_id",
        )
        for spec in LOOKUP_SPECS
    ]
    return reduce(DataFrame.union, lookups)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final activity metrics per catalog and event-time hour."""
    lake = Lake.in_scratch(spark)
    replay = StreamReplay(lake)
    versions = _version_stream(replay, spark, data_dir, "catalog_name", "time", "mag")
    replay.run(monitors.track_hourly_activity(versions, lake))
    schema = "catalog_name string, hour_start bigint, n_messages bigint, n_late bigint, max_mag double"
    return monitors.monitor_table(lake, "hourly_activity").read_as(schema)


def stream_cursor_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return the cursor and run status per collector and dataset."""
    lake = Lake.in_scratch(spark)
    replay = StreamReplay(lake)
    run_log = replay.stream(
        "run_audit", read_input(spark, data_dir, "run_audit"), "run_seq"
    )
    replay.run(monitors.track_cursors(run_log, lake))
    return monitors.collector_cursors(lake).read()


def stream_strong_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final alerts for events that reached magnitude 5, including those later withdrawn."""
    lake = create_working_lake(spark, data_dir, "stored_catalogs")
    replay = StreamReplay(lake)
    versions = _version_stream(
        replay, spark, data_dir, "id", "catalog_name", "updated", "mag", "status"
    )
    replay.run(monitors.raise_alerts(versions, lake))
    return monitors.alert_table(lake).read().drop("catalog_name")


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final activity bursts per catalog."""
    lake = Lake.in_scratch(spark)
    replay = StreamReplay(lake)
    versions = _version_stream(
        replay, spark, data_dir, "id", "catalog_name", "time", "mag"
    )
    replay.run(monitors.track_bursts(versions, lake))
    return monitors.read_bursts(lake)


def stream_landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published event's landing latency, which is null if it never landed."""
    lake = Lake.in_scratch(spark)
    replay = StreamReplay(lake)
    versions = _version_stream(replay, spark, data_dir, "id", "mag")
    replay.run(
        monitors.track_landings(
            versions, _response_stream(replay, spark, data_dir), lake
        )
    )
    return monitors.read_latencies(lake)


def stream_live_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every area three times using recorded replies, and return the events loaded from the stored cursor onward."""
    lake = create_working_lake(spark, data_dir, "ingest_cursors")
    load = AreaLoad(
        lake,
        create_recorded_service(spark, data_dir),
        read_recorded_areas(spark, data_dir),
    )
    for poll_time in POLL_CLOCKS:
        run_available_now(
            spark,
            poll_service(spark, load, poll_time),
            lake.path("state", "checkpoints"),
        )
    schema = f"collector_id bigint, id string, time bigint, mag double, {HOUR_PARTITION_SCHEMA}, extracted_at string"
    return lake.hourly_table().read_as(schema)


def _version_stream(
    replay: StreamReplay, spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    versions = read_versions(spark, data_dir).select(
        "message_id", "published_at", *columns
    )
    return replay.stream("event_feed", versions, "published_at")


def _response_stream(
    replay: StreamReplay, spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay.stream("api_responses", read_responses(spark, data_dir), "run_at")
