"""Validate every built-in query that has a SQL equivalent against DuckDB on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tremorlake.analytics import queries as analytics
from tremorlake.analytics import queries_sql as analytics_sql
from tremorlake.maintenance import queries as maintenance
from tremorlake.maintenance import queries_sql as maintenance_sql
from tremorlake.monitoring import queries as monitoring
from tremorlake.monitoring import queries_sql as monitoring_sql
from tremorlake.plans import queries as plans
from tremorlake.plans import queries_sql as plans_sql
from tremorlake.sources import queries as sources
from tremorlake.sources import queries_sql as sources_sql
from tremorlake.streaming import queries as streaming
from tremorlake.streaming import queries_sql as streaming_sql
from tremorlake.tables import queries as tables
from tremorlake.tables import queries_sql as tables_sql

STATEMENTS = {
    sources.empty_row_removal: sources_sql.EMPTY_ROW_REMOVAL,
    sources.endpoint_scan: sources_sql.ENDPOINT_SCAN,
    sources.events_extract: sources_sql.EVENTS_EXTRACT,
    sources.lossy_value_quarantine: sources_sql.LOSSY_VALUE_QUARANTINE,
    sources.newest_events_request: sources_sql.NEWEST_EVENTS_REQUEST,
    sources.null_column_pruning: sources_sql.NULL_COLUMN_PRUNING,
    sources.property_schema_discovery: sources_sql.PROPERTY_SCHEMA_DISCOVERY,
    sources.schema_drift_by_run: sources_sql.SCHEMA_DRIFT_BY_RUN,
    tables.append_with_schema_merge: tables_sql.APPEND_WITH_SCHEMA_MERGE,
    tables.create_table_if_absent: tables_sql.CREATE_TABLE_IF_ABSENT,
    tables.delete_then_insert: tables_sql.DELETE_THEN_INSERT,
    tables.geojson_export: tables_sql.GEOJSON_EXPORT,
    tables.hour_replacement_losses: tables_sql.HOUR_REPLACEMENT_LOSSES,
    tables.hour_replacement_preview: tables_sql.HOUR_REPLACEMENT_PREVIEW,
    tables.overwrite_with_new_schema: tables_sql.OVERWRITE_WITH_NEW_SCHEMA,
    tables.partition_range_read: tables_sql.PARTITION_RANGE_READ,
    tables.table_summary: tables_sql.TABLE_SUMMARY,
    tables.table_write_history: tables_sql.SIZES_AFTER_EACH_WRITE,
    plans.events_backfill: plans_sql.EVENTS_BACKFILL,
    plans.events_first_load: plans_sql.EVENTS_FIRST_LOAD,
    plans.events_incremental_load: plans_sql.EVENTS_INCREMENTAL_LOAD,
    plans.events_load_restart: plans_sql.EVENTS_LOAD_RESTART,
    plans.events_rebuild_from_responses: plans_sql.EVENTS_REBUILD_FROM_RESPONSES,
    plans.events_scheduled_runs: plans_sql.EVENTS_SCHEDULED_RUNS,
    plans.hourly_event_summary: plans_sql.HOURLY_EVENT_SUMMARY,
    plans.ingestion_time_fallback: plans_sql.INGESTION_TIME_FALLBACK,
    plans.late_data_overlap_reload: plans_sql.LATE_DATA_OVERLAP_RELOAD,
    plans.other_feed_hourly_load: plans_sql.OTHER_FEED_HOURLY_LOAD,
    plans.payload_files_load: plans_sql.PAYLOAD_FILES_LOAD,
    plans.per_catalog_cursor_advance: plans_sql.PER_CATALOG_CURSOR_ADVANCE,
    plans.request_slice_plan: plans_sql.REQUEST_SLICE_PLAN,
    maintenance.events_upsert_by_id: maintenance_sql.EVENTS_UPSERT_BY_ID,
    maintenance.hour_partition_compaction: maintenance_sql.HOUR_PARTITION_COMPACTION,
    maintenance.legacy_geometry_migration: maintenance_sql.LEGACY_GEOMETRY_MIGRATION,
    maintenance.lost_hours_repair: maintenance_sql.LOST_HOURS_REPAIR,
    maintenance.misfiled_rows_repair: maintenance_sql.MISFILED_ROWS_REPAIR,
    maintenance.quarantine_replay: maintenance_sql.OUTCOMES_OF_QUARANTINED_FEATURES,
    maintenance.run_audit_retention: maintenance_sql.RUN_AUDIT_RETENTION,
    maintenance.source_table_reconciliation: maintenance_sql.SOURCE_TABLE_RECONCILIATION,
    maintenance.stored_duplicate_cleanup: maintenance_sql.STORED_DUPLICATE_CLEANUP,
    monitoring.cursor_fault_audit: monitoring_sql.CURSOR_FAULT_AUDIT,
    monitoring.endpoint_health_by_day: monitoring_sql.ENDPOINT_HEALTH_BY_DAY,
    monitoring.failure_streaks: monitoring_sql.FAILURE_STREAKS,
    monitoring.fetch_coverage_gaps: monitoring_sql.FETCH_COVERAGE_GAPS,
    monitoring.hourly_volume_anomalies: monitoring_sql.HOURLY_VOLUME_ANOMALIES,
    monitoring.late_arrival_profile: monitoring_sql.LATE_ARRIVAL_PROFILE,
    monitoring.lookup_reference_check: monitoring_sql.LOOKUP_NAME_USAGE,
    monitoring.run_status_rollup: monitoring_sql.RUN_STATUS_ROLLUP,
    analytics.activity_grid: analytics_sql.ACTIVITY_GRID,
    analytics.aftershock_sequences: analytics_sql.AFTERSHOCK_SEQUENCES,
    analytics.approx_busiest_cells: analytics_sql.BUSIEST_CELLS,
    analytics.calendar_rollup: analytics_sql.CALENDAR_ROLLUP,
    analytics.cross_catalog_duplicates: analytics_sql.CROSS_CATALOG_DUPLICATES,
    analytics.event_alias_groups: analytics_sql.EVENT_ALIAS_GROUPS,
    analytics.event_revision_history: analytics_sql.EVENT_REVISION_HISTORY,
    analytics.events_as_of_new_year: analytics_sql.EVENTS_AS_OF_NEW_YEAR,
    analytics.magnitude_frequency: analytics_sql.MAGNITUDE_FREQUENCY,
    analytics.strongest_events_per_day: analytics_sql.STRONGEST_EVENTS_PER_DAY,
    analytics.validated_events_table: analytics_sql.VALIDATED_EVENTS_TABLE,
    streaming.stream_activity_bursts: streaming_sql.STREAM_ACTIVITY_BURSTS,
    streaming.stream_cursor_tracking: streaming_sql.STREAM_CURSOR_TRACKING,
    streaming.stream_events_upsert: streaming_sql.STREAM_EVENTS_UPSERT,
    streaming.stream_hourly_activity: streaming_sql.STREAM_HOURLY_ACTIVITY,
    streaming.stream_landing_latency: streaming_sql.STREAM_LANDING_LATENCY,
    streaming.stream_response_ingest: streaming_sql.STREAM_RESPONSE_INGEST,
    streaming.stream_strong_event_alerts: streaming_sql.STREAM_STRONG_EVENT_ALERTS,
}
JSON_COLUMNS = {
    sources.events_extract: ["geometry"],
    plans.events_first_load: ["geometry"],
    maintenance.legacy_geometry_migration: ["geometry_json"],
}


def compare(spark, data_dir, query):
    result_df = query(spark, data_dir)
    if query is maintenance.hour_partition_compaction:
        assert result_df.filter("files_before < n_appends").isEmpty()
        result_df = result_df.drop("files_before")
    assert_matches_sql(
        result_df, STATEMENTS[query], data_dir, JSON_COLUMNS.get(query, ())
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each spends most of its time between small Spark jobs."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        query: pool.submit(compare, spark, data_dir, query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
