"""Streaming jobs that maintain metrics and alerts.

None of them uses a watermark: late data is always included, and results do not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    max_by,
    struct,
    try_variant_get,
    when,
)

from tremorlake.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    format_date_column,
    floor_to,
    shift_millis,
)
from tremorlake.functions.values import is_true
from tremorlake.outcomes import OK
from tremorlake.scratch import materialize
from tremorlake.sources.features import unnest_features
from tremorlake.sources.feed import (
    STRONG_MAGNITUDE,
    VERSION_ORDER,
    is_withdrawn,
    meets_min_magnitude,
)
from tremorlake.sources.responses import CATALOGS, decode_event_responses
from tremorlake.streaming.repeats import deduplicate_stream
from tremorlake.streaming.runner import Job, foreach_batch_sink
from tremorlake.tables.keyed import KeyedTable
from tremorlake.tables.lake import Lake
from tremorlake.tables.table import Table

SESSION_GAP_MS = 30 * MINUTE_MS


def monitor_table(lake: Lake, name: str, *partition_by: str) -> Table:
    """Return a monitor's output table."""
    return lake.table(name, partition_by, layer="live")


def collector_cursors(lake: Lake) -> KeyedTable:
    """Return the table maintained by `track_cursors`."""
    schema = (
        "collector_id bigint, entity string, last_value bigint, rows_written bigint, "
        "last_run_seq bigint, last_status string, last_ok_run_seq bigint"
    )
    return KeyedTable(
        monitor_table(lake, "collector_cursors"), ["collector_id", "entity"], schema
    )


def alert_table(lake: Lake) -> KeyedTable:
    """Return the table maintained by `raise_alerts`."""
    schema = (
        "id string, catalog_name string, raised_at bigint, raised_mag double, catalog_listed boolean, "
        "current_mag double, withdrawn boolean"
    )
    return KeyedTable(monitor_table(lake, "alerts"), ["id"], schema)


def track_hourly_activity(versions: DataFrame, lake: Lake) -> Job:
    """Maintain `hourly_activity`: total and late message counts and max magnitude per catalog and event-time hour."""
    messages = versions.filter(col("time").isNotNull() & meets_min_magnitude()).select(
        "message_id",
        "catalog_name",
        floor_to("time", HOUR_MS).alias("hour_start"),
        (col("published_at") - HOUR_MS > col("time")).alias("is_late"),
        "mag",
    )
    metrics = (
        deduplicate_stream(messages, ["message_id"])
        .groupBy("catalog_name", "hour_start")
        .agg(
            count("*").alias("n_messages"),
            count_if("is_late").alias("n_late"),
            F.max("mag").alias("max_mag"),
        )
        .withColumn("event_day", format_date_column("hour_start"))
    )
    table = monitor_table(lake, "hourly_activity", "event_day")
    return {
        "activity": foreach_batch_sink(
            metrics,
            lambda batch: table.upsert(batch, ["catalog_name", "hour_start"]),
            "update",
        )
    }


def track_cursors(run_log: DataFrame, lake: Lake) -> Job:
    """Maintain `collector_cursors` from the run log: the cursor, rows written and last run per collector and entity."""

    def when_ok(name: str) -> Column:
        return when(col("status") == OK, col(name))

    keys = ["collector_id", "entity"]
    cursors = (
        deduplicate_stream(
            run_log.select(
                "audit_id", *keys, "run_seq", "status", "row_count", "last_value"
            ),
            ["audit_id"],
        )
        .groupBy(*keys)
        .agg(
            F.max(when_ok("last_value")).alias("last_value"),
            F.sum(coalesce(when_ok("row_count"), lit(0))).alias("rows_written"),
            F.max("run_seq").alias("last_run_seq"),
            max_by("status", struct("run_seq", "audit_id")).alias("last_status"),
            F.max(when_ok("run_seq")).alias("last_ok_run_seq"),
        )
    )
    return {
        "cursors": foreach_batch_sink(cursors, collector_cursors(lake).update, "update")
    }


def raise_alerts(
    versions: DataFrame, lake: Lake, min_magnitude: float = STRONG_MAGNITUDE
) -> Job:
    """Maintain `alerts`: one row per event that ever reached `min_magnitude`.

    An alert is marked `withdrawn` if the event's latest version is withdrawn or no longer meets the threshold.
    `catalog_listed` reflects the lake's catalogs table at the time the alert is raised or updated.
    """
    trigger = when(
        meets_min_magnitude(min_magnitude),
        struct("published_at", "message_id", "mag", "catalog_name"),
    )
    alert_state = struct(
        "mag",
        (is_true(meets_min_magnitude(min_magnitude)) & ~is_withdrawn()).alias("stands"),
    )
    alerts = (
        versions.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min(trigger).alias("trigger"),
            max_by(alert_state, struct(*VERSION_ORDER)).alias("newest"),
        )
        .filter(col("trigger").isNotNull())
        .select(
            "id",
            "trigger.catalog_name",
            col("trigger.published_at").alias("raised_at"),
            col("trigger.mag").alias("raised_mag"),
            col("newest.mag").alias("current_mag"),
            (~col("newest.stands")).alias("withdrawn"),
        )
    )

    def upsert_alerts(batch: DataFrame) -> None:
        catalogs = lake.table(CATALOGS.entity).read_as("catalog_name string").distinct()
        enriched = batch.join(
            catalogs.withColumn("catalog_listed", lit(True)), "catalog_name", "left"
        )
        alert_table(lake).update(enriched.fillna({"catalog_listed": False}))

    return {"alerts": foreach_batch_sink(alerts, upsert_alerts, "update")}


def track_bursts(versions: DataFrame, lake: Lake) -> Job:
    """Track bursts: per-catalog event sessions with a 30-minute inactivity gap. Read the result with `read_bursts`.

    The state holds one small row per catalog, 30-minute slot and event, so a busy catalog does not cause skew. Each
    batch appends the rows it updated. Their ranges only widen, so duplicate appends do not affect the result.
    """
    event_ranges = (
        versions.filter(meets_min_magnitude())
        .dropna(subset=["id", "catalog_name", "time"])
        .groupBy("catalog_name", floor_to("time", SESSION_GAP_MS).alias("slot"), "id")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("mag").alias("max_mag"),
        )
        .withColumn("event_day", format_date_column("slot"))
    )
    return {
        "sightings": foreach_batch_sink(
            event_ranges,
            monitor_table(lake, "burst_sightings", "event_day").append,
            "update",
        )
    }


def read_bursts(lake: Lake, min_events: int = 5) -> DataFrame:
    """Return the bursts with at least `min_events` distinct events, including those still in progress."""
    event_ranges = monitor_table(lake, "burst_sightings").read_as(
        "catalog_name string, slot bigint, id string, first_time bigint, last_time bigint, max_mag double"
    )
    time_bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    # Events in one slot are less than the session gap apart, so it is enough to sessionize the slots (48 per day).
    slot_window = Window.partitionBy("catalog_name").orderBy("slot")
    exceeds_gap = col("first_time") > shift_millis(
        lag("last_time").over(slot_window), SESSION_GAP_MS
    )
    slots = (
        event_ranges.groupBy("catalog_name", "slot")
        .agg(*time_bounds)
        .withColumn("after_quiet", exceeds_gap)
    )
    burst_ids = slots.select(
        "catalog_name", "slot", count_if("after_quiet").over(slot_window).alias("burst")
    )
    return (
        event_ranges.join(materialize(burst_ids), ["catalog_name", "slot"])
        .groupBy("catalog_name", "burst")
        .agg(
            *time_bounds,
            count_distinct("id").alias("n_events"),
            F.max("max_mag").alias("max_mag")
        )
        .filter(col("n_events") >= min_events)
        .drop("burst")
    )


def track_landings(versions: DataFrame, responses: DataFrame, lake: Lake) -> Job:
    """Track when each event was first published and first landed in a response. Read the result with `read_latencies`.

    Both streams are aggregated into one state row per event, so either can run ahead and neither is buffered.
    """
    published = versions.filter(meets_min_magnitude()).select("id", "published_at")
    features = unnest_features(decode_event_responses(responses), ["run_at"])
    landed = features.select(
        try_variant_get("feature", "$.id", "string").alias("id"), "run_at"
    )
    first_seen = (
        published.unionByName(landed, allowMissingColumns=True)
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("published_at").alias("first_published_at"),
            F.min("run_at").alias("first_landed_at"),
        )
    )
    # The timestamps only decrease, so appending each update is sufficient and duplicate appends are harmless.
    return {
        "landings": foreach_batch_sink(
            first_seen, monitor_table(lake, "landings").append, "update"
        )
    }


def read_latencies(lake: Lake) -> DataFrame:
    """Return each published event's first landing time and latency. Both are null if it has not landed."""
    changes = monitor_table(lake, "landings").read_as(
        "id string, first_published_at bigint, first_landed_at bigint"
    )
    return (
        changes.groupBy("id")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("first_published_at", "first_landed_at")
            ]
        )
        .filter(col("first_published_at").isNotNull())
        .withColumn("latency_ms", col("first_landed_at") - col("first_published_at"))
    )
