"""Predefined queries that fetch, classify, decode and profile data. Each takes a session and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, octet_length, struct

from tremorlake.functions.times import HOUR_PARTITION_COLUMNS, instant
from tremorlake.inputs import read_input, read_responses, read_versions
from tremorlake.operators.profile import (
    drop_empty_columns,
    drop_empty_rows,
    profile_columns,
)
from tremorlake.plans.quarantine import set_aside
from tremorlake.scratch import materialize, staged
from tremorlake.session import (
    as_schema,
    create_local_dataframe,
    use_small_arrow_batches,
)
from tremorlake.sources.extract import extract_events
from tremorlake.sources.features import (
    EVENT_PROPERTIES,
    flatten_features,
    unnest_features,
)
from tremorlake.sources.feed import (
    current_events,
    event_versions,
    get_latest_events,
    payload_columns,
    meets_min_magnitude,
)
from tremorlake.sources.properties import (
    check_types,
    count_properties,
    resolve_schema,
    resolve_types,
    detect_schema_drift,
)
from tremorlake.sources.request import ROW_LIMIT, TimeWindow
from tremorlake.sources.responses import (
    decode_event_responses,
    decode_responses,
    succeeded,
)
from tremorlake.sources.service import REQUEST_COLUMNS, Service
from tremorlake.sources.transport import Reply, recorded_transport
from tremorlake.tables.lake import EVENTS, Lake

log = logging.getLogger(__name__)

CORE_PROPERTIES = "time bigint, updated bigint, mag double, place string, alert string"
CHECKED_PROPERTIES = (
    "time bigint, updated bigint, tz bigint, felt bigint, nst bigint, mag double, gap double, rms double, "
    "alert string, place string, status string"
)


def endpoint_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests offline, write the responses to the landing layer, and list them."""
    requests = read_input(spark, data_dir, "api_responses").select(
        *REQUEST_COLUMNS, struct(*Reply._fields).alias("recorded")
    )
    landing_table = Lake.in_scratch(spark).table("responses", layer="landing")
    with use_small_arrow_batches(spark):
        landing_table.append(Service(recorded_transport).scan(requests))
    return landing_table.read().select(
        "response_id",
        "request",
        "http_status",
        "content_type",
        "error",
        octet_length("body").cast("bigint").alias("body_bytes"),
        succeeded().alias("succeeded"),
    )


def response_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's body format, status (ok, empty or failed) and failure reason."""
    decoded_df = decode_responses(read_responses(spark, data_dir))
    with use_small_arrow_batches(spark):
        return materialize(
            decoded_df.select(
                "response_id", "endpoint", "body_format", "status", "reason", "n_items"
            )
        )


def events_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flattened, timestamped event rows from all valid responses and quarantine the rest."""
    schema = as_schema(CORE_PROPERTIES)
    extraction = extract_events(read_responses(spark, data_dir), schema)
    set_aside(Lake.in_scratch(spark), extraction)
    log.info(
        "Extracted %d events up to the time %s",
        extraction.row_count,
        extraction.last_value,
    )
    return extraction.events().select(
        "response_id",
        "feature_index",
        "id",
        "geometry",
        *schema.names,
        *HOUR_PARTITION_COLUMNS,
        "extracted_at"
    )


def newest_events_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a single request for a nine-day window, returning its events and the total match count."""
    window = TimeWindow(instant("2023-12-28"), instant("2024-01-06"))
    events = current_events(
        read_versions(spark, data_dir),
        ["time", "mag", "place"],
        window.holds("time") & meets_min_magnitude(),
    )
    return get_latest_events(events, ROW_LIMIT).select(
        "id", "row_no", "time", "mag", "place", "n_matching"
    )


def property_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each property key in the responses: JSON type counts, inferred column type, and first and last run."""
    run_bounds = (
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )
    with use_small_arrow_batches(spark):
        counts = materialize(
            count_properties(_features(spark, data_dir), by=["run_at"])
        )
    return resolve_types(counts, *run_bounds)


def schema_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of all runs into one table and report schema drift per run."""
    features = _features(spark, data_dir)
    table = Lake.in_scratch(spark).table(EVENTS)
    with use_small_arrow_batches(spark):
        counts = materialize(count_properties(features, by=["run_at"]))
        schema = resolve_schema(counts, EVENT_PROPERTIES)
        table.append(
            flatten_features(
                features, schema, ["response_id", "run_at"], keep_surplus=True
            )
        )
    return detect_schema_drift(
        counts, table.read().groupBy("run_at").agg(count("*").alias("n_rows"))
    )


def lossy_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features that match the declared types, quarantine the rest, and return one row per violation."""
    lake = Lake.in_scratch(spark)
    quarantine = lake.quarantine("lossy_features")
    key_columns = ["response_id", "feature_index"]
    features = check_types(
        _features(spark, data_dir), as_schema(CHECKED_PROPERTIES), key_columns
    )
    with use_small_arrow_batches(spark), staged(features) as validated_df:
        is_valid = col("feature").isNull()
        lake.table(EVENTS).append(
            validated_df.filter(is_valid).select(
                *key_columns, "id", "geometry", "typed.*"
            )
        )
        quarantine.append(
            validated_df.filter(~is_valid).select(*key_columns, "feature", "violations")
        )
    return quarantine.read().select(*key_columns, inline("violations"))


def null_column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as one batch without its all-null columns, and report each column's counts and if it was kept."""
    feed = read_input(spark, data_dir, "event_feed")
    batch_df = event_versions(feed).select(*payload_columns(feed))
    row_count, non_null_counts = profile_columns(batch_df)
    table = Lake.in_scratch(spark).table(EVENTS)
    table.append(drop_empty_columns(batch_df, non_null_counts))
    retained_columns = table.schema().names
    report = [
        (name, row_count, non_null_count, name in retained_columns)
        for name, non_null_count in non_null_counts.items()
    ]
    return create_local_dataframe(
        spark,
        report,
        "column_name string, n_rows bigint, n_filled bigint, kept boolean",
    )


def empty_row_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed messages that have at least one non-null payload value."""
    feed = read_input(spark, data_dir, "event_feed")
    return drop_empty_rows(event_versions(feed), payload_columns(feed)).select(
        "message_id", "id", "time", "n_filled"
    )


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest_features(
        decode_event_responses(read_responses(spark, data_dir)),
        ["response_id", "run_at"],
    )
