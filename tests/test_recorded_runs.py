"""Validate the live queries on recorded responses against a pure-Python reference implementation."""

import json
from functools import partial

from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tremorlake.functions.times import HOUR_MS, format_millis
from tremorlake.plans.queries import RUN_AT, live_ingest_run
from tremorlake.session import run_concurrently
from tremorlake.streaming.queries import POLL_CLOCKS, stream_live_polling

REPLIES_SQL = """
SELECT area_id, asked_at, window_start, window_end, page_no, row_limit,
       if(http_status < 400 AND contains(content_type, 'application/json'), body, '')
FROM window_replies ORDER BY reply_id
"""


def fetch(responses, area_id, run_at, start, end, page=1):
    """Return (id, time) pairs for a time slice, bisecting or paginating when a response hits the row limit.

    Raises if any required response is missing or invalid.
    """
    row_limit, body = responses[area_id, run_at, start, end, page]
    features = dict.get(json.loads(body), "features") or []
    if len(features) >= row_limit and end - start > 1000:
        midpoint = (start + end) // 2000 * 1000
        return fetch(responses, area_id, run_at, start, midpoint) + fetch(
            responses, area_id, run_at, midpoint, end
        )
    rows = [
        {"id": item.get("id"), **(item.get("properties") or {})}
        for item in features
        if isinstance(item, dict)
    ]
    timestamped_events = [
        (row["id"], row["time"]) for row in rows if type(row.get("time")) is int
    ]
    slice_events = [
        (event_id, event_time)
        for event_id, event_time in timestamped_events
        if start <= event_time < end
    ]
    return slice_events + (
        fetch(responses, area_id, run_at, start, end, page + 1)
        if len(features) >= row_limit
        else []
    )


def simulate_incremental_load(data_dir, run_times):
    with connect_duckdb(data_dir) as connection:
        responses = {row[:5]: row[5:] for row in connection.sql(REPLIES_SQL).fetchall()}
        ((initial_cursor,),) = connection.sql(
            """SELECT "last_value" FROM ingest_cursors WHERE entity = 'events'"""
        ).fetchall()
    partitions = {}
    for area_id in {request_key[0] for request_key in responses}:
        cursor = initial_cursor
        for run_at in run_times:
            event_times, failed_hours = [], []
            for hour in range(cursor - cursor % HOUR_MS, run_at, HOUR_MS):
                try:
                    if events := fetch(
                        responses, area_id, run_at, hour, hour + HOUR_MS
                    ):
                        partitions[area_id, hour] = [
                            (area_id, event_id, event_time, format_millis(run_at))
                            for event_id, event_time in events
                        ]
                        event_times += [event_time for _, event_time in events]
                except (KeyError, ValueError, TypeError):
                    failed_hours.append(hour)
            cursor = max(
                cursor, min(failed_hours[:1] + sorted(event_times)[-1:], default=cursor)
            )
    return [row for rows in partitions.values() for row in rows]


def test_each_complete_hour_is_loaded_once_per_area(spark, data_dir):
    result_dfs = run_concurrently(
        spark,
        *[
            partial(query, spark, data_dir)
            for query in (live_ingest_run, stream_live_polling)
        ],
    )
    for result_df, run_times in zip(result_dfs, ([RUN_AT], POLL_CLOCKS), strict=True):
        expected = simulate_incremental_load(data_dir, run_times)
        assert len(expected) > 100
        assert_same_rows(
            collect_rows(result_df, "collector_id", "id", "time", "extracted_at"),
            expected,
        )
