"""Predefined loads. Each takes a session and a data directory, runs in an isolated lake and returns the result."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    format_string,
    greatest,
    lit,
    regexp_extract,
)

from tremorlake.functions.times import (
    DAY_MS,
    HOUR_PARTITION_COLUMNS,
    HOUR_PARTITION_SCHEMA,
    epoch_millis,
    instant,
    now,
)
from tremorlake.functions.values import replace_nan_with_null
from tremorlake.inputs import (
    read_input,
    read_responses,
    read_versions,
    read_recorded_areas,
    create_recorded_service,
    create_working_lake,
)
from tremorlake.plans.areas import AreaLoad
from tremorlake.plans.backfill import Backfill, list_days_with_rows, source_by_day
from tremorlake.plans.documents import (
    load_latest_versions,
    load_payload_files,
    load_with_time_fallback,
)
from tremorlake.plans.drills import LakeWithCursorOutage, LakeWithTableOutage, run_drill
from tremorlake.plans.incremental import IncrementalLoad, TableSource
from tremorlake.plans.landed import ingest_landed_runs, rebuild_events
from tremorlake.plans.live import run_ingestion
from tremorlake.plans.lookups import refresh_lookup
from tremorlake.plans.overlap import run_and_compare
from tremorlake.plans.slices import plan_slices
from tremorlake.plans.windows import ResumePolicy, plan_catalog_cursors
from tremorlake.scratch import materialize
from tremorlake.session import create_local_dataframe
from tremorlake.sources.feed import (
    FeedSource,
    current_events,
    event_versions,
    payload_columns,
    meets_min_magnitude,
)
from tremorlake.sources.payload_files import write_payload_files
from tremorlake.sources.request import EVENTS_ENDPOINT, ROW_LIMIT, TimeWindow
from tremorlake.sources.responses import CATALOGS, CONTRIBUTORS, LookupSpec, succeeded
from tremorlake.tables.lake import EVENTS, Lake

log = logging.getLogger(__name__)

RUN_AT = instant("2024-01-06T00:00:00")

_LOAD_METADATA_SCHEMA = f"{HOUR_PARTITION_SCHEMA}, extracted_at string"


def hourly_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw responses and return the event count, maximum magnitude and latest event time per UTC hour."""
    lake = Lake.in_scratch(spark)
    load_latest_versions(lake, read_responses(spark, data_dir))
    return (
        lake.hourly_table()
        .read()
        .groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_events"),
            F.max("mag").alias("max_mag"),
            F.max("time").alias("last_value"),
        )
    )


def bronze_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed run to the three stored tables and return the outcome per run and dataset."""
    lake = create_working_lake(
        spark, data_dir, "stored_events", "stored_catalogs", "stored_contributors"
    )
    report = ingest_landed_runs(lake, read_responses(spark, data_dir))
    if not report.all_ok:
        log.info("Not every run succeeded for: %s", ", ".join(report.not_ok))
    outcomes_df = report.outcomes.withColumnsRenamed(
        {"entity": "dataset", "row_count": "batch_rows"}
    )
    return outcomes_df.select(
        "run_at", "dataset", "status", "batch_rows", "table_rows", "all_ok"
    )


def live_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one live ingestion from the stored cursor against recorded responses and return the loaded events."""
    lake = create_working_lake(spark, data_dir, "ingest_cursors")
    service = create_recorded_service(spark, data_dir, RUN_AT)
    load = AreaLoad(lake, service, read_recorded_areas(spark, data_dir))
    report = run_ingestion(lake, service, RUN_AT, load=load)
    if report.error:
        raise report.error
    log.info("Empty, failed or with gaps: %s", report.not_ok)
    return lake.hourly_table().read_as(
        f"collector_id bigint, id string, time bigint, mag double, {_LOAD_METADATA_SCHEMA}"
    )


def catalogs_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogs table after a full refresh from the latest valid response."""
    return _refresh_and_read_lookup(spark, data_dir, CATALOGS)


def contributors_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributors table after a full refresh from the latest valid response."""
    return _refresh_and_read_lookup(spark, data_dir, CONTRIBUTORS)


def events_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events table and cursor after an initial load with a 24-hour lookback."""
    lake = Lake.in_scratch(spark)
    IncrementalLoad(lake, _feed_source(spark, data_dir)).run(
        instant("2024-01-05T06:30:00")
    )
    event_schema = "id string, geometry string, time bigint, updated bigint, mag double, felt bigint, place string"
    return _with_cursor(
        lake, lake.hourly_table().read_as(f"{event_schema}, {_LOAD_METADATA_SCHEMA}")
    )


def events_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events table and cursor after an incremental load from the stored cursor."""
    lake = create_working_lake(spark, data_dir, "stored_events", "ingest_cursors")
    IncrementalLoad(lake, _feed_source(spark, data_dir)).run(RUN_AT)
    events_df = lake.hourly_table().read_as(
        f"id string, time bigint, updated bigint, mag double, alert string, {_LOAD_METADATA_SCHEMA}"
    )
    return _with_cursor(lake, replace_nan_with_null(events_df))


def events_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: a failed table write, a failed cursor save, then two successful runs with the same run time."""
    lake = create_working_lake(spark, data_dir, "stored_events", "ingest_cursors")
    source = _feed_source(spark, data_dir)
    attempts = (
        (LakeWithTableOutage(spark, lake.root), "2024-01-05T00:00:00"),
        (LakeWithCursorOutage(spark, lake.root), "2024-01-05T06:00:00"),
        (lake, "2024-01-05T12:00:00"),
        (lake, "2024-01-05T12:00:00"),
    )
    report_rows = []
    for attempt, (attempt_lake, run_time) in enumerate(attempts, start=1):
        result = run_drill(IncrementalLoad(attempt_lake, source), instant(run_time))
        state = lake.hourly_table().read().count(), lake.cursors.last_value(EVENTS)
        report_rows.append((attempt, result.window.start, result.batch_rows, *state))
    schema = "attempt int, window_start bigint, batch_rows bigint, table_rows bigint, last_value bigint"
    return create_local_dataframe(spark, report_rows, schema)


def events_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events table after ten daily loads into an empty lake."""
    lake = Lake.in_scratch(spark)
    load = IncrementalLoad(lake, _feed_source(spark, data_dir))
    for day in range(10):
        load.run(instant("2023-12-28T00:30:00") + day * DAY_MS)
    return lake.hourly_table().read_as(
        f"id string, time bigint, updated bigint, mag double, {_LOAD_METADATA_SCHEMA}"
    )


def events_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history, stopping halfway and resuming, then aggregate the table by UTC day."""
    lake = Lake.in_scratch(spark)
    feed_df = read_input(spark, data_dir, "event_feed")
    history_df = current_events(
        event_versions(feed_df),
        payload_columns(feed_df),
        meets_min_magnitude() & (col("time") < RUN_AT),
    )
    with source_by_day(history_df) as source:
        days = list_days_with_rows(source(TimeWindow(None, RUN_AT), RUN_AT))
        backfill = Backfill(IncrementalLoad(lake, source))
        backfill.run(days, RUN_AT, max_days=len(days) // 2)
        backfill.run(days, RUN_AT)
    return (
        lake.hourly_table()
        .read_as(f"time bigint, {HOUR_PARTITION_SCHEMA}")
        .groupBy(concat_ws("-", *HOUR_PARTITION_COLUMNS[:3]).alias("event_day"))
        .agg(
            count("*").alias("n_events"),
            count_distinct("partition_hour").cast("int").alias("n_hours"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def events_rebuild_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events table rebuilt from the landed responses of all complete runs."""
    lake = Lake.in_scratch(spark)
    rebuild_events(lake, read_responses(spark, data_dir))
    event_schema = (
        "response_id bigint, feature_index int, id string, time bigint, mag double"
    )
    return lake.hourly_table().read_as(f"{event_schema}, {_LOAD_METADATA_SCHEMA}")


def payload_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each events response to the landing directory, load the files and return per-file statistics."""
    lake = Lake.in_scratch(spark)
    landing_dir = lake.path("landing", "payloads")
    has_payload = (
        (col("endpoint") == EVENTS_ENDPOINT)
        & succeeded()
        & col("body").rlike(r"(?U)\S")
    )
    payloads_df = read_responses(spark, data_dir).filter(has_payload)
    write_payload_files(
        payloads_df.withColumn("file_name", format_string("%d.json", "response_id")),
        landing_dir,
    )
    file_stats_df = load_payload_files(lake, landing_dir, now())
    response_id = (
        regexp_extract("source_file", r"/(-?\d+)\.json$", 1)
        .cast("bigint")
        .alias("response_id")
    )
    return file_stats_df.select(
        response_id, "corrupt", "n_features", "n_loaded", "first_time", "last_time"
    )


def ingestion_time_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses, partitioning those with no time property by ingestion time, and return each feature's route."""
    return load_with_time_fallback(
        Lake.in_scratch(spark), read_responses(spark, data_dir)
    )


def per_catalog_cursor_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one window per catalog from its own cursor, and save all the advanced cursors."""
    cursors_df = read_input(spark, data_dir, "ingest_cursors")
    plan_df = materialize(
        plan_catalog_cursors(read_versions(spark, data_dir), cursors_df, RUN_AT)
    )
    Lake.in_scratch(spark).cursors.save(plan_df)
    return plan_df.drop("incremental_column")


def other_feed_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load an unrelated feed by its `ts` column in two runs, then aggregate by hour."""
    lake = Lake.in_scratch(spark)
    feed_df = read_input(spark, data_dir, "events")
    table = lake.hourly_table("user_events")
    load = IncrementalLoad(
        lake,
        TableSource(feed_df, "ts"),
        "user_events",
        "ts",
        ResumePolicy(lookback_hours=None),
    )
    load.run(instant("2024-01-15T12:30:00") - 1)
    load.run(
        feed_df.agg(greatest(F.max(epoch_millis(feed_df, "ts")), lit(now()))).first()[0]
    )
    loaded_df = table.read_as(
        f"ts {feed_df.schema['ts'].dataType.simpleString()}, {HOUR_PARTITION_SCHEMA}"
    )
    return loaded_df.groupBy(*HOUR_PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"),
        F.max(epoch_millis(loaded_df, "ts")).alias("last_value"),
    )


def late_data_overlap_reload(
    spark: SparkSession, data_dir: str, overlap_hours: int = 72
) -> DataFrame:
    """Reload from `overlap_hours` before the cursor's hour and count the late-arriving and revised events per hour."""
    lake = create_working_lake(spark, data_dir, "stored_events", "ingest_cursors")
    policy = ResumePolicy(overlap_hours=overlap_hours)
    return run_and_compare(
        IncrementalLoad(lake, _feed_source(spark, data_dir), policy=policy), RUN_AT
    )


def request_slice_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the request slices to fetch ten days without truncation, for the default row limit and a low one."""
    events_df = current_events(
        read_versions(spark, data_dir), ["time"], meets_min_magnitude()
    )
    return plan_slices(
        events_df, instant("2023-12-27"), n_days=10, row_limits=[ROW_LIMIT, 100]
    )


def _feed_source(spark: SparkSession, data_dir: str) -> FeedSource:
    return FeedSource(read_input(spark, data_dir, "event_feed"))


def _refresh_and_read_lookup(
    spark: SparkSession, data_dir: str, spec: LookupSpec
) -> DataFrame:
    lake = create_working_lake(spark, data_dir, f"stored_{spec.entity}")
    refresh_lookup(lake, spec, read_responses(spark, data_dir))
    return lake.table(spec.entity).read()


def _with_cursor(lake: Lake, df: DataFrame) -> DataFrame:
    return df.withColumn(
        "last_value", lit(lake.cursors.last_value(EVENTS)).cast("bigint")
    )
