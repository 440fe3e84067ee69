"""Ad hoc loads of GeoJSON documents outside of scheduled runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when
from pyspark.sql.types import StructType

from tremorlake.functions.times import HOUR_PARTITION_COLUMNS, derive_hour_partitions
from tremorlake.operators.latest import latest_per_key
from tremorlake.plans.quarantine import set_aside
from tremorlake.scratch import materialize
from tremorlake.session import run_concurrently
from tremorlake.sources.extract import extract_documents, extract_events
from tremorlake.sources.features import EVENT_PROPERTIES
from tremorlake.sources.feed import event_struct, meets_min_magnitude
from tremorlake.sources.payload_files import read_payload_files
from tremorlake.sources.request import MIN_MAGNITUDE
from tremorlake.tables.lake import EVENTS, Lake

BY_EVENT_TIME = "event_time"
BY_RUN_TIME = "fallback"
REJECTED = "rejected"

_BATCH_STATS_COLUMNS = ("_timeless", "_last_value")


def load_latest_versions(
    lake: Lake,
    responses: DataFrame,
    min_magnitude: float = MIN_MAGNITUDE,
    schema: StructType = EVENT_PROPERTIES,
) -> None:
    """Deduplicate events by ID, and write the latest version of each if it meets `min_magnitude`."""
    with extract_events(responses, schema) as extraction:
        events_df = extraction.events().dropna(subset="id")
        order_by = ["updated", "response_id", "feature_index"]
        # A version below the threshold only serves to supersede older ones, so null its payload before the shuffle.
        event = when(
            meets_min_magnitude(min_magnitude), event_struct(events_df.columns)
        ).alias("event")
        latest_df = latest_per_key(
            events_df.select("id", *order_by, event), ["id"], order_by
        ).dropna(subset="event")
        write_events = partial(
            lake.hourly_table().replace_partitions, latest_df.select("id", "event.*")
        )
        run_concurrently(lake.spark, write_events, partial(set_aside, lake, extraction))


def load_payload_files(
    lake: Lake, folder: str, run_at: int, schema: StructType = EVENT_PROPERTIES
) -> DataFrame:
    """Append the features of every file in `folder` to the events table, and return per-file load statistics.

    A corrupt file is quarantined in full and has null statistics. Reloading a file is idempotent.
    """
    documents_df = read_payload_files(lake.spark, folder).withColumn(
        "run_at", lit(run_at).cast("bigint")
    )
    with extract_documents(documents_df, ["source_file"], schema) as extraction:
        is_corrupt = count("failure_reason") > 0
        file_stats_df = extraction.rows.groupBy("source_file").agg(
            is_corrupt.alias("corrupt"),
            when(~is_corrupt, count("feature_index")).alias("n_features"),
            when(~is_corrupt, count("time")).alias("n_loaded"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        report_df, *_ = run_concurrently(
            lake.spark,
            partial(materialize, file_stats_df),
            partial(
                lake.hourly_table().append_new, extraction.events(), extraction.position
            ),
            partial(set_aside, lake, extraction),
        )
    return report_df


def load_with_time_fallback(
    lake: Lake, responses: DataFrame, schema: StructType = EVENT_PROPERTIES
) -> DataFrame:
    """Load responses that may lack the `time` property entirely, and return each feature's `route`.

    Such a response is partitioned by its run hour. Its rows do not advance the cursor, and are appended because
    overwriting the partition would delete its existing events. In other responses, rows without a time are rejected.
    """
    table = lake.hourly_table()
    with extract_events(responses, schema) as extraction:
        aggregates = ~bool_or("has_time_key"), F.max("time")
        batch_stats_df = materialize(
            extraction.rows.groupBy("response_id")
            .agg(*aggregates)
            .toDF("response_id", *_BATCH_STATS_COLUMNS)
        )
        route = (
            when(col("_timeless"), BY_RUN_TIME)
            .when(col("time").isNull(), REJECTED)
            .otherwise(BY_EVENT_TIME)
        )
        routed_df = (
            extraction.rows.dropna(subset="feature_index")
            .join(batch_stats_df, "response_id")
            .withColumns(
                {"_route": route, "_filed_at": expr("if(_timeless, run_at, time)")}
            )
            .withColumns(derive_hour_partitions("_filed_at"))
        )

        def filter_by_route(route_name: str) -> DataFrame:
            return routed_df.filter(col("_route") == route_name).drop(
                "_route", "_filed_at", *_BATCH_STATS_COLUMNS
            )

        def write_events() -> None:
            table.replace_partitions(extraction.events())
            table.append_new(
                extraction.events(filter_by_route(BY_RUN_TIME)), extraction.position
            )

        report_df = routed_df.selectExpr(
            *extraction.position,
            "_route route",
            *HOUR_PARTITION_COLUMNS,
            "_last_value batch_last_value"
        )
        materialized_report_df, *_ = run_concurrently(
            lake.spark,
            partial(materialize, report_df),
            write_events,
            partial(set_aside, lake, extraction, filter_by_route(REJECTED)),
        )
    if extraction.cursor is not None:
        lake.cursors.advance(EVENTS, "time", extraction.cursor)
    return materialized_report_df
