"""Predefined ingestion monitoring reports. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import instant
from tremorlake.inputs import read_input, read_responses, read_versions
from tremorlake.monitoring import arrivals, lookups, requests, runs
from tremorlake.sources.feed import current_events
from tremorlake.tables.lake import Lake


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges that each collector never fetched completely."""
    return requests.find_coverage_gaps(read_responses(spark, data_dir))


def endpoint_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts, failures, payload size and response times per endpoint."""
    return requests.summarize_endpoint_health(
        read_input(spark, data_dir, "api_responses")
    )


def run_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's overall status and the datasets that did not succeed."""
    return runs.summarize_run_statuses(read_input(spark, data_dir, "run_audit"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failed runs and its recovery time."""
    return runs.find_failure_streaks(read_input(spark, data_dir, "run_audit"))


def cursor_fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor updates that cause data to be skipped or refetched."""
    return runs.detect_cursor_faults(read_input(spark, data_dir, "run_audit"))


def lookup_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names added or removed by each refresh of the catalog and contributor lookups."""
    return lookups.detect_lookup_changes(read_responses(spark, data_dir))


def lookup_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the catalogs and contributors referenced by current events against the lookup tables."""
    return lookups.summarize_name_usage(
        current_events(read_versions(spark, data_dir), ["catalog_name", "sources"]),
        read_input(spark, data_dir, "stored_catalogs"),
        read_input(spark, data_dir, "stored_contributors"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and revisions that each candidate overlap window would miss, per catalog."""
    return arrivals.count_missed_by_overlap(read_versions(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-catalog percentiles of the lag between event time and publication."""
    return arrivals.estimate_lag_quantiles(read_versions(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts per catalog over nine days, flagging `silent` and `burst` hours."""
    events = current_events(read_versions(spark, data_dir), ["catalog_name", "time"])
    return arrivals.detect_volume_anomalies(
        events, instant("2023-12-28T00:00:00"), instant("2024-01-05T23:00:00")
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an id sketch per catalog and day, then estimate distinct event counts from the stored sketches."""
    table = Lake.in_scratch(spark).table("daily_id_sketches", layer="silver")
    table.overwrite(arrivals.daily_id_sketches(read_versions(spark, data_dir)))
    return arrivals.estimate_distinct_events(table.read())
