import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FakeTransport,
    at,
    list_files_by_partition,
    make_events_response,
    feature,
    create_df,
    make_list_response,
    make_feed_message,
    responses_of,
    versions_of,
)
from tests.comparing import collect_rows, collect_values
from tremorlake.functions.times import MINUTE_MS
from tremorlake.plans.incremental import IncrementalLoad
from tremorlake.plans.live import ServiceSource
from tremorlake.plans.quarantine import FAILED_DOCUMENTS, REJECTED_FEATURES
from tremorlake.session import create_local_dataframe
from tremorlake.sources.service import Service
from tremorlake.streaming import ingest, monitors
from tremorlake.streaming.polling import poll_service
from tremorlake.streaming.runner import run_available_now
from tremorlake.tables.keyed import KeyedTable
from tremorlake.tables.state import RUN_LOG_SCHEMA
from tremorlake.tables.table import Table


class FileStreamHarness:
    """Parquet file source for streaming tests. Each `deliver` call appends rows and restarts the job from its checkpoint."""

    def __init__(self, lake, build_df, name="inbox"):
        self._lake = lake
        self._build = build_df
        self._folder = lake.path("landing", name)
        empty_df = build_df(lake.spark)
        empty_df.write.parquet(self._folder)
        self.stream = lake.spark.readStream.schema(empty_df.schema).parquet(
            self._folder
        )

    def deliver(self, job, *rows):
        self._build(self._lake.spark, *rows).write.mode("append").parquet(self._folder)
        run_available_now(
            self._lake.spark, job, self._lake.path("state", "checkpoints")
        )


def test_upsert_moves_and_deletes_revised_events_and_ignores_stale_versions(lake):
    source = FileStreamHarness(lake, versions_of)
    table = lake.hourly_table()
    job = ingest.upsert_events(source.stream, lake, ["time", "mag"])
    initial_versions = [
        make_feed_message(1, "moved", time=at("01:00"), updated=1, mag=3.0),
        make_feed_message(2, "weakened", time=at("02:00"), mag=3.0),
    ]
    unrevised = [
        make_feed_message(3, "neighbour", time=at("01:30"), mag=3.0),
        make_feed_message(4, "far", time=at("09:00"), mag=3.0),
    ]
    source.deliver(job, *initial_versions, *unrevised)
    unaffected_files = list_files_by_partition(table)["2024/01/01/09"]
    source.deliver(
        job,
        make_feed_message(5, "moved", time=at("03:00"), updated=2, mag=4.0),
        make_feed_message(6, "weakened", time=at("02:00"), updated=1, mag=1.0),
        make_feed_message(7, "moved", updated=3, mag=9.0),
    )
    source.deliver(job, *initial_versions)
    assert collect_rows(table.read(), "id", "mag", "partition_hour") == [
        ("far", 3.0, "09"),
        ("moved", 4.0, "03"),
        ("neighbour", 3.0, "01"),
    ]
    assert list_files_by_partition(table)[
        "2024/01/01/09"
    ] == unaffected_files and "2024/01/01/02" not in list_files_by_partition(table)
    assert collect_values(
        lake.quarantine(ingest.REJECTED_MESSAGES).read(), "message_id"
    ) == [7]


def test_batch_replay_after_crash_is_idempotent(lake, monkeypatch):
    source = FileStreamHarness(lake, responses_of)
    original_append_new = Table.append_new
    job = ingest.ingest_responses(source.stream, lake)

    def fail_after_events_write(table, *args):
        original_append_new(table, *args)
        if table.path == lake.hourly_table().path:
            raise OSError("lost the connection")

    responses = make_events_response(
        *[feature("a", time=1)] * 2, feature("undated")
    ), make_events_response(http_status=500)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the connection"
    ):
        patch.setattr(Table, "append_new", fail_after_events_write)
        source.deliver(job, *responses)
    source.deliver(job, make_events_response(feature("b", time=2), response_id=3))
    assert collect_values(lake.hourly_table().read(), "id") == ["a", "a", "b"]
    assert [
        lake.quarantine(name).read().count()
        for name in (FAILED_DOCUMENTS, REJECTED_FEATURES)
    ] == [1, 1]


@pytest.mark.parametrize("remember", [None, "1 hour"])
def test_versions_are_deduplicated_regardless_of_age(lake, remember):
    source = FileStreamHarness(lake, versions_of)
    table = lake.table("versions")
    job = ingest.append_deduplicated_versions(source.stream, table, remember)
    source.deliver(
        job,
        *[make_feed_message(1, "a", updated=10**12)] * 50,
        make_feed_message(2, "a"),
        make_feed_message(3, None),
    )
    source.deliver(job, make_feed_message(4, "a"), make_feed_message(5, "a", updated=1))
    assert collect_values(table.read(), "message_id") == [1, 2, 5]


def test_lookup_refresh_ignores_stale_responses(lake):
    source = FileStreamHarness(lake, responses_of)
    table = lake.table("catalogs")
    job = ingest.refresh_lookups(source.stream, lake)
    source.deliver(job, make_list_response("catalogs", "b", "", run_at=2))
    files = list_files_by_partition(table)
    source.deliver(
        job,
        make_list_response("catalogs", "old", run_at=1, response_id=8),
        make_list_response("catalogs", run_at=3),
    )
    assert list_files_by_partition(table) == files and collect_rows(
        table.read(), "entry_no", "catalog_name"
    ) == [(1, "b"), (2, None)]
    assert not lake.table("contributors").exists()


def test_hourly_activity_includes_late_rows_and_skips_duplicates(lake):
    source = FileStreamHarness(lake, versions_of)
    job = monitors.track_hourly_activity(source.stream, lake)
    pre_epoch_message = make_feed_message(1, None, catalog=None, time=-1, mag=3.0)
    source.deliver(
        job, pre_epoch_message, make_feed_message(2, "a", time=at("00:00"), mag=3.0)
    )
    source.deliver(
        job,
        pre_epoch_message,
        make_feed_message(
            3, "b", catalog=None, time=-2, mag=4.0, published_at=at("00:00")
        ),
    )
    activity_df = (
        monitors.monitor_table(lake, "hourly_activity").read().drop("event_day")
    )
    assert collect_rows(activity_df) == [
        (None, -3_600_000, 2, 1, 4.0),
        ("aa", at("00:00"), 1, 0, 3.0),
    ]


def test_alert_is_withdrawn_when_revision_arrives_first(spark, lake):
    lake.table("catalogs").append(
        create_local_dataframe(
            spark, [("aa",), ("aa",), (None,)], "catalog_name string"
        )
    )
    source = FileStreamHarness(lake, versions_of)
    job = monitors.raise_alerts(source.stream, lake)
    source.deliver(
        job,
        make_feed_message(2, "a", updated=2, mag=4.0),
        make_feed_message(4, "b", updated=2, mag=6.0, published_at=9),
    )
    source.deliver(
        job,
        make_feed_message(1, "a", updated=1, mag=5.0),
        make_feed_message(3, "b", catalog=None, updated=1, mag=5.5),
    )
    alerts_df = monitors.alert_table(lake).read()
    assert collect_rows(
        alerts_df, "id", "raised_mag", "catalog_listed", "current_mag", "withdrawn"
    ) == [
        ("a", 5.0, True, 4.0, True),
        ("b", 5.5, False, 6.0, False),
    ]


def test_late_row_merges_two_bursts(lake):
    def make_messages(*minutes):
        return [
            make_feed_message(1, str(minute), time=int(minute * MINUTE_MS), mag=3.0)
            for minute in minutes
        ]

    source = FileStreamHarness(lake, versions_of)
    job = monitors.track_bursts(source.stream, lake)
    source.deliver(job, *make_messages(-40, -30, 30, 40, 70.001))
    assert collect_values(monitors.read_bursts(lake, min_events=1), "n_events") == [
        1,
        2,
        2,
    ]
    source.deliver(job, *make_messages(0, 30))
    assert collect_rows(monitors.read_bursts(lake)) == [
        ("aa", -40 * MINUTE_MS, 40 * MINUTE_MS, 5, 3.0)
    ]


def test_cursor_tracking_handles_out_of_order_entries_and_writes_only_changed_rows(
    lake,
):
    def make_log_entry(audit_id, collector_id, status, last_value):
        fields = {
            "entity": "events",
            "run_seq": audit_id,
            "status": status,
            "row_count": 1,
            "last_value": last_value,
        }
        return {"audit_id": audit_id, "collector_id": collector_id, **fields}

    source = FileStreamHarness(
        lake, lambda spark, *rows: create_df(spark, RUN_LOG_SCHEMA, rows)
    )
    job = monitors.track_cursors(source.stream, lake)
    cursors = monitors.collector_cursors(lake)
    source.deliver(
        job,
        make_log_entry(3, 0, "failed", 99),
        make_log_entry(2, 0, "ok", 10),
        *[make_log_entry(n, n, "ok", 1) for n in range(9, 99)],
    )
    source.deliver(job, make_log_entry(1, 0, "ok", 20), make_log_entry(2, 0, "ok", 10))
    assert cursors.table.read().filter("change_no = 2").count() == 1
    assert collect_rows(cursors.read().filter("collector_id = 0")) == [
        (0, "events", 20, 2, 3, "failed", 2)
    ]


def test_keyed_table_compacts_superseded_rows(spark, lake):
    keyed_table = KeyedTable(
        lake.table("keyed"), ["key"], "key string, value int", compact_every=3
    )
    for rows in ([("a", 1), (None, 1)], [(None, 2)], [("a", 2)], [("a", 3)]):
        keyed_table.update(create_local_dataframe(spark, rows, keyed_table.schema))
    assert (
        collect_rows(keyed_table.read()) == [(None, 2), ("a", 3)]
        and keyed_table.table.read().count() == 3
    )


def test_latency_is_tracked_when_response_arrives_before_feed_message(lake):
    feed_source = FileStreamHarness(lake, versions_of)
    response_source = FileStreamHarness(lake, responses_of, "replies")
    job = monitors.track_landings(feed_source.stream, response_source.stream, lake)
    response_source.deliver(job, make_events_response(feature("a"), run_at=50))
    feed_source.deliver(
        job,
        make_feed_message(1, "a", mag=3.0, published_at=10),
        make_feed_message(2, "b", mag=3.0, published_at=5),
    )
    response_source.deliver(job, make_events_response(feature("a"), run_at=30))
    assert collect_rows(monitors.read_latencies(lake)) == [
        ("a", 10, 30, 20),
        ("b", 5, None, None),
    ]


def test_each_poll_resumes_from_cursor_like_a_batch_run(spark, lake):
    publish_times = {
        "00:30": "00:31",
        "01:10": "01:11",
        "01:58": "02:03",
        "02:40": "02:41",
    }
    lake.cursors.advance("events", "time", at("01:20"))

    def poll(poll_time, failing=()):
        published_features = tuple(
            feature(time, time=at(time), mag=3.0)
            for time in publish_times
            if publish_times[time] <= poll_time
        )
        load = IncrementalLoad(
            lake,
            ServiceSource(
                lake,
                Service(FakeTransport(published_features, failing), max_parallel=1),
            ),
        )
        run_available_now(
            spark,
            poll_service(spark, load, at(poll_time)),
            lake.path("state", "checkpoints"),
        )
        return collect_values(lake.hourly_table().read(), "id")

    assert poll("02:01") == poll("02:05", failing=("query",)) == ["01:10"]
    assert poll("03:00") == ["01:10", "01:58", "02:40"]
    assert lake.cursors.last_value("events") == at("02:40")
    assert collect_values(lake.run_log.read(), "status") == ["failed", "ok", "ok"]
