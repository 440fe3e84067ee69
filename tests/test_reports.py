"""Test monitoring and analytics reports on edge cases that the sample tables may not cover."""

import math

from tests.builders import (
    NAN,
    at,
    make_events_response,
    feature,
    create_df,
    make_feed_message,
    responses_of,
    create_stored_df,
    versions_of,
)
from tests.comparing import assert_same_rows, collect_rows
from tremorlake.analytics import curated, linking, reports
from tremorlake.functions.times import HOUR_MS
from tremorlake.maintenance.retention import select_retained_entries
from tremorlake.monitoring import arrivals, requests, runs
from tremorlake.session import create_local_dataframe
from tremorlake.tables.state import RUN_LOG_SCHEMA


def run_log(spark, *entries):
    """Build one collector's events run log from (run_seq, status, last_value) tuples in log order, duplicating each row."""
    common_fields = {"collector_id": 1, "entity": "events"}
    records = [
        {
            **common_fields,
            "audit_id": audit_id,
            "run_seq": seq,
            "status": status,
            "last_value": cursor,
            "run_time": f"2000-01-0{seq}",
        }
        for audit_id, (seq, status, cursor) in enumerate(entries)
    ]
    return create_df(spark, RUN_LOG_SCHEMA, records * 2)


def test_finds_coverage_gaps_between_complete_windows(spark):
    def make_window_response(start, end, *features, **fields):
        return make_events_response(
            *features, window_start=start, window_end=end, **fields
        )

    responses_df = responses_of(
        spark,
        make_window_response(0, 10, http_status=None),
        make_window_response(10, 20),
        make_window_response(20, 50),
        make_window_response(25, 30),
        make_window_response(45, 55, feature("a"), row_limit=1),
        make_window_response(56, 58, http_status=500),
        make_window_response(60, 70),
        make_window_response(60, 70, feature("a"), row_limit=1),
        make_window_response(75, 80, body="[]"),
        make_window_response(90, 90),
        make_window_response(None, 200),
    )
    assert collect_rows(requests.find_coverage_gaps(responses_df)) == [
        (1, 0, 10, False),
        (1, 50, 60, True),
        (1, 70, 80, False),
    ]


def test_response_time_percentiles_are_observed_values(spark):
    timed_responses = [
        {"endpoint": "timed", "elapsed_ms": elapsed_ms}
        for elapsed_ms in (*range(1, 21), None)
    ]
    health_df = requests.summarize_endpoint_health(
        responses_of(spark, *timed_responses, {"endpoint": "untimed", "body": "é"})
    )
    assert collect_rows(health_df, "n_requests", "body_bytes", "p50_ms", "p95_ms") == [
        (1, 2, None, None),
        (21, 0, 10, 19),
    ]


def test_retries_override_status_and_failure_streaks_span_skipped_runs(spark):
    statuses = [
        (1, "failed"),
        (1, "ok"),
        (2, "failed"),
        (4, "failed"),
        (5, "empty"),
        (6, "failed"),
    ]
    run_log_df = run_log(spark, *[(seq, status, None) for seq, status in statuses])
    assert [row[2:] for row in collect_rows(runs.find_failure_streaks(run_log_df))] == [
        (2, 4, 2, "2000-01-02", "2000-01-05"),
        (6, 6, 1, "2000-01-06", None),
    ]
    retried_run = collect_rows(runs.summarize_run_statuses(run_log_df))[0]
    assert retried_run == (
        1,
        1,
        "missing",
        "missing",
        "ok",
        False,
        "catalogs,contributors",
        0,
    )


def test_cursor_faults_are_detected_against_previous_maximum(spark):
    cursor_updates = [
        (1, "failed", 5),
        (2, "ok", 9),
        (3, "ok", 0),
        (4, "ok", 7),
        (5, "empty", 9),
        (6, "ok", None),
    ]
    run_log_df = run_log(spark, *cursor_updates)
    assert collect_rows(
        runs.detect_cursor_faults(run_log_df), "run_seq", "fault", "shift_ms"
    ) == [
        (1, "saved_without_write", None),
        (3, "reset", -9),
        (4, "moved_back", -2),
    ]


def test_retention_keeps_last_write_and_cursor_entries_past_cutoff(spark):
    run_log_df = run_log(
        spark, (1, "ok", 5), (2, "ok", 9), (3, "ok", None), (4, "failed", 99)
    )
    assert collect_rows(
        select_retained_entries(run_log_df, at("00:00")), "run_seq", "kept_for"
    ) == [(2, "cursor"), (3, "last_write")]


def test_volume_anomalies_use_trailing_24_hour_median(spark):
    hourly_counts = [2] * 23 + [500, 0, 11]
    rows = [
        ("aa", hour * HOUR_MS)
        for hour, count in enumerate(hourly_counts)
        for _ in range(count)
    ]
    events_df = create_local_dataframe(
        spark, [*rows, ("dormant", None)], "catalog_name string, time bigint"
    )
    assert [
        row[2:]
        for row in collect_rows(
            arrivals.detect_volume_anomalies(events_df, 24 * HOUR_MS, 25 * HOUR_MS)
        )
    ] == [
        (0, 2.0, "silent"),
        (11, 2.0, "burst"),
        (0, 0.0, None),
        (0, 0.0, None),
    ]


def test_reject_reason_is_first_failed_validation(spark):
    valid_fields = {"published_at": 5, "time": 5, "mag": 1.0, "position": (180, -90)}
    overrides_by_reason = {
        "deleted": {"status": "deleted", "time": None},
        "future_time": {"time": 6},
        "no_location": {"position": (NAN, 200)},
        "no_magnitude": {"mag": NAN},
        "no_time": {"time": None},
        "out_of_range": {"position": (0, 90.1)},
    }
    messages = [
        make_feed_message(n, reason, **valid_fields | overrides)
        for n, (reason, overrides) in enumerate(overrides_by_reason.items())
    ]
    validated_df = curated.validate_events(
        versions_of(
            spark,
            *messages,
            make_feed_message(9, "valid", place="a, b,\t Ñu \n", **valid_fields),
        )
    )
    expected = [
        *((reason, reason, None) for reason in overrides_by_reason),
        ("valid", None, "Ñu"),
    ]
    assert collect_rows(validated_df, "id", "reject_reason", "region_name") == expected


def test_revision_history_is_ordered_by_update_time_not_publication(spark):
    versions_df = versions_of(
        spark,
        make_feed_message(1, "a", updated=30, time=0, mag=NAN),
        make_feed_message(2, "a", updated=10, time=0, mag=9.0),
        make_feed_message(3, "a", updated=10, time=-1, mag=3.0),
        make_feed_message(4, "a", updated=20, time=0, mag=3.5),
        make_feed_message(5, "a", time=0),
    )
    history_df = curated.build_revision_history(versions_df)
    assert collect_rows(
        history_df, "version_no", "valid_from", "valid_to", "mag_change", "hour_moved"
    ) == [
        (1, 10, 20, None, None),
        (2, 20, 30, 0.5, True),
        (3, 30, None, None, False),
    ]
    assert collect_rows(curated.get_events_as_of(history_df, 20), "mag") == [(3.5,)]


def test_rollup_of_empty_table_returns_grand_total(spark):
    totals_df = reports.rollup_by_calendar(create_stored_df(spark))
    assert collect_rows(totals_df, "grain", "n_rows", "n_ids", "max_mag") == [
        ("all", 0, 0, None)
    ]


def test_b_value_requires_magnitude_above_threshold(spark):
    events_df = create_local_dataframe(
        spark,
        [("flat", 2.5), (None, 2.5), (None, 3.5)],
        "catalog_name string, mag double",
    )
    b_value = 2 * math.log10(math.e)
    expected = [
        (None, 2.5, 1, 2, b_value),
        (None, 3.5, 1, 1, b_value),
        ("flat", 2.5, 1, 1, None),
    ]
    assert_same_rows(
        collect_rows(reports.compute_magnitude_distribution(events_df)), expected
    )


def test_grid_wraps_at_antimeridian_and_clamps_at_pole(spark):
    positions = [(180, 90), (-180, 89.5), (-0.5, -90)]
    events_df = versions_of(
        spark,
        *[
            make_feed_message(1, "a", position=position, mag=3.0)
            for position in positions
        ],
    )
    cells_df = reports.aggregate_activity_by_cell(events_df)
    assert collect_rows(cells_df, "cell_lon", "cell_lat", "n_events") == [
        (-180, 89, 2),
        (-1, -90, 1),
    ]


def test_aliases_without_rows_link_groups_but_are_not_used_as_group_ids(spark):
    aliases = [
        ("c", ",a,"),
        ("d", ",a,,d,"),
        ("d", ",e"),
        ("e", None),
        ("f", ", c,"),
        (None, ",c,f,"),
    ]
    versions_df = versions_of(
        spark,
        *[
            make_feed_message(n, event_id, ids=alias_ids)
            for n, (event_id, alias_ids) in enumerate(aliases)
        ],
    )
    assert collect_rows(linking.find_alias_groups(versions_df)) == [
        ("c", "c", 3),
        ("d", "c", 3),
        ("e", "c", 3),
        ("f", "f", 1),
    ]
