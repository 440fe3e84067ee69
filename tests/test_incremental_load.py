from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import (
    at,
    list_files_by_partition,
    create_feed_df,
    make_feed_message,
    versions_of,
)
from tests.comparing import collect_rows, collect_values
from tremorlake.functions.times import DAY_MS, HOUR_MS, SECOND_MS, instant
from tremorlake.plans.backfill import Backfill, list_days_with_rows
from tremorlake.plans.drills import LakeWithCursorOutage, run_drill
from tremorlake.plans.incremental import IncrementalLoad, LoadFailedError, TableSource
from tremorlake.plans.overlap import run_and_compare
from tremorlake.plans.slices import plan_slices
from tremorlake.plans.windows import ResumePolicy, plan_catalog_cursors
from tremorlake.session import create_local_dataframe
from tremorlake.sources.feed import FeedSource
from tremorlake.sources.request import TimeWindow
from tremorlake.tables.lake import Lake
from tremorlake.tables.state import CURSOR_SCHEMA


@pytest.fixture(scope="module")
def source(spark):
    return FeedSource(
        create_feed_df(
            spark,
            make_feed_message(
                1,
                "a",
                time=instant("2023-12-31T23:59:59.999"),
                mag=2.5,
                position=(-70.5, -33.25, 10),
            ),
            make_feed_message(2, "b", time=at("00:10"), mag=4.0, felt=3),
            make_feed_message(3, "c", time=at("00:40:00.840"), mag=3.1),
            make_feed_message(4, "d", time=at("00:50"), mag=5.2, alert="green"),
            make_feed_message(5, "e", time=at("01:05"), mag=2.9),
            make_feed_message(6, "weak", time=at("01:10"), mag=2.4),
            make_feed_message(
                7, "late", time=at("00:20"), mag=3.0, published_at=at("03:00")
            ),
        )
    )


def read_stored_ids(lake):
    return "".join(collect_values(lake.hourly_table().read_as("id string"), "id"))


@pytest.mark.parametrize(
    ("policy", "cursor", "start"),
    [
        (ResumePolicy(), None, at("06:30") - DAY_MS),
        (ResumePolicy(overlap_hours=72), 0, at("06:30") - DAY_MS),
        (ResumePolicy(lookback_hours=None), None, None),
        (ResumePolicy(), at("00:40:00.840"), at("00:00")),
        (ResumePolicy(), -1, -HOUR_MS),
        (ResumePolicy(overlap_hours=2), at("05:59"), at("03:00")),
    ],
)
def test_resume_policy_computes_window_start(spark, policy, cursor, start):
    assert policy.window(cursor, at("06:30")) == TimeWindow(start, at("06:30"))
    assert (
        spark.range(1)
        .select(policy.window_start(lit(cursor).cast("bigint"), at("06:30")))
        .first()[0]
        == start
    )


def test_second_run_preserves_boundary_partition_rows_and_evolves_schema(lake, source):
    load = IncrementalLoad(lake, source)
    table = lake.hourly_table()
    load.run(at("00:45"))
    assert read_stored_ids(lake) == "abc" and lake.cursors.last_value("events") == at(
        "00:40:00.840"
    )
    assert not {"tz", "alert"} & set(table.schema().names)
    prior_year_files = list_files_by_partition(table)["2023/12/31/23"]

    load.run(at("01:30"))
    assert collect_rows(table.read(), "id", "alert", "extracted_at") == [
        ("a", None, "2024-01-01T00:45:00"),
        *(
            (event_id, "green" if event_id == "d" else None, "2024-01-01T01:30:00")
            for event_id in "bcde"
        ),
    ]
    assert list_files_by_partition(table)["2023/12/31/23"] == prior_year_files
    assert collect_rows(
        lake.run_log.read(), "run_time", "status", "row_count", "last_value"
    ) == [
        ("2024-01-01T00:45:00", "ok", 3, at("00:40:00.840")),
        ("2024-01-01T01:30:00", "ok", 4, at("01:05")),
    ]


def test_resuming_mid_hour_loses_earlier_rows_in_partition(lake, source):
    load = IncrementalLoad(lake, source, policy=ResumePolicy(align_ms=SECOND_MS))
    load.run(at("00:45"))
    load.run(at("01:30"))
    assert read_stored_ids(lake) == "acde"


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.integers(at("00:00"), at("01:30")), min_size=1, max_size=2))
def test_incremental_runs_match_full_load_for_any_schedule(spark, source, run_times):
    lake = Lake.in_scratch(spark)
    for run_at in [*sorted(run_times), at("01:30")]:
        IncrementalLoad(lake, source).run(run_at)
    assert read_stored_ids(lake) == "abcde" and lake.cursors.last_value("events") == at(
        "01:05"
    )


def test_empty_batch_writes_neither_table_nor_cursor(lake, source):
    assert (
        IncrementalLoad(lake, source).run(instant("2020-01-01")).outcome.status
        == "empty"
    )
    assert not lake.hourly_table().exists() and not lake.cursors.table.exists()


def test_write_task_failure_leaves_table_and_cursor_unchanged(lake, source):
    IncrementalLoad(lake, source).run(at("00:45"))
    files_before = list_files_by_partition(lake.hourly_table())
    with pytest.raises(LoadFailedError):
        IncrementalLoad(
            lake, lambda *args: source(*args).withColumn("felt", lit(0.5))
        ).run(at("01:30"))
    assert list_files_by_partition(
        lake.hourly_table()
    ) == files_before and lake.cursors.last_value("events") == at("00:40:00.840")
    assert collect_values(lake.run_log.read(), "status") == ["failed", "ok"]


def test_rerun_after_cursor_save_failure_is_idempotent(spark, lake, source):
    run_drill(
        IncrementalLoad(LakeWithCursorOutage(spark, lake.root), source), at("01:30")
    )
    assert (
        read_stored_ids(lake) == "abcde" and lake.cursors.last_value("events") is None
    )
    IncrementalLoad(lake, source).run(at("01:30"))
    assert read_stored_ids(lake) == "abcde" and lake.cursors.last_value("events") == at(
        "01:05"
    )


def test_overlap_loads_late_arriving_events_without_moving_cursor(lake, source):
    IncrementalLoad(lake, source).run(at("01:30"))
    report_df = run_and_compare(
        IncrementalLoad(lake, source, policy=ResumePolicy(overlap_hours=1)), at("04:00")
    )
    assert collect_rows(
        report_df, "partition_hour", "rows_before", "rows_after", "n_new"
    ) == [("00", 3, 4, 1), ("01", 1, 1, 0)]
    assert lake.cursors.last_value("events") == at("01:05")


def test_batch_without_time_column_is_appended_to_run_hour_partition(
    spark, lake, source
):
    IncrementalLoad(lake, source).run(at("01:30"))
    result = IncrementalLoad(
        lake, lambda *_: create_local_dataframe(spark, [("z",)], "id string")
    ).run(at("01:45"))
    assert result.outcome.operation == "append"
    assert collect_values(
        lake.hourly_table().read().filter("partition_hour = '01'"), "id"
    ) == ["e", "z"]
    assert lake.cursors.last_value("events") == at("01:05")


def test_load_uses_custom_time_column_and_quarantines_null_timestamps(spark, lake):
    clicks_df = create_local_dataframe(
        spark,
        [(1, datetime(2024, 3, 10, 2, 30)), (2, None)],
        "click int, ts timestamp_ntz",
    )
    IncrementalLoad(
        lake, TableSource(clicks_df, "ts"), "clicks", "ts", ResumePolicy(None)
    ).run(instant("2025-01-01"))
    assert collect_rows(
        lake.hourly_table("clicks").read(), "click", "partition_hour"
    ) == [(1, "02")]
    assert collect_values(lake.quarantine("clicks_without_time").read(), "click") == [2]
    assert collect_rows(lake.cursors.read()) == [
        ("clicks", "ts", instant("2024-03-10T02:30"))
    ]


def test_backfill_resumes_without_reloading_completed_days(spark, lake):
    event_times = [-1, at("00:00") - DAY_MS, at("00:00") - 1, at("00:00")]
    history_df = create_local_dataframe(
        spark, zip("abcd", event_times, strict=True), "id string, time bigint"
    )
    days = list_days_with_rows(history_df)
    requested_windows = []

    def spy_source(window, run_at):
        requested_windows.append(window)
        return TableSource(history_df)(window, run_at)

    assert (
        Backfill(IncrementalLoad(lake, spy_source)).run(days, at("12:00"), max_days=1)
        == days[1:]
    )
    resumed_backfill = Backfill(IncrementalLoad(lake, spy_source))
    assert resumed_backfill.run(days, at("12:00")) == []
    assert requested_windows == [
        TimeWindow(-DAY_MS, -1),
        TimeWindow(days[1], at("12:00")),
    ]
    assert read_stored_ids(lake) == "abcd" and lake.cursors.last_value("events") == at(
        "00:00"
    )
    assert resumed_backfill.finished_days() == set(days[:2])


def test_each_catalog_uses_its_own_cursor_and_incremental_column(spark):
    cursors = [
        ("ahead", "properties.time", at("23:00")),
        ("revised", "properties.updated", at("02:30")),
        ("idle", None, 0),
    ]
    versions_df = versions_of(
        spark,
        *[
            make_feed_message(
                1, "a", catalog="revised", time=1, updated=at("02:45"), mag=3.0
            )
        ]
        * 2,
        make_feed_message(2, "b", catalog="ahead", time=at("03:00"), mag=3.0),
        make_feed_message(3, "c", catalog="new", time=at("04:00"), mag=3.0),
        make_feed_message(4, "d", catalog=None, time=at("04:00"), mag=3.0),
    )
    plan_df = plan_catalog_cursors(
        versions_df, create_local_dataframe(spark, cursors, CURSOR_SCHEMA), at("06:00")
    )
    assert collect_rows(
        plan_df, "entity", "incremental_column", "first_run", "n_messages", "last_value"
    ) == [
        ("ahead", "properties.time", False, 0, at("23:00")),
        ("idle", None, True, 0, 0),
        ("new", "properties.time", True, 1, at("04:00")),
        ("revised", "properties.updated", False, 1, at("02:45")),
    ]


def test_slice_plan_covers_range_and_flags_one_second_slice_at_limit(spark):
    events_df = create_local_dataframe(
        spark, [(at("07:00:01") + n,) for n in range(3)], "time bigint"
    )
    slices = collect_rows(
        plan_slices(events_df, at("00:00"), 2, [3]),
        "slice_start",
        "slice_end",
        "n_events",
        "still_full",
    )
    starts, ends, *_ = zip(*slices, strict=True)
    assert [*starts, at("00:00") + 2 * DAY_MS] == [at("00:00"), *ends]
    assert [row for row in slices if row[2] or row[3]] == [
        (at("07:00:01"), at("07:00:02"), 3, True)
    ]


def test_drop_empty_removes_all_null_rows(spark, lake):
    df = create_local_dataframe(
        spark, [("a", 1), (None, None), ("undated", None)], "id string, time bigint"
    )
    IncrementalLoad(
        lake, TableSource(df), policy=ResumePolicy(lookback_hours=None), drop_empty=True
    ).run(5)
    assert read_stored_ids(lake) == "a"
    assert collect_values(lake.quarantine("events_without_time").read(), "id") == [
        "undated"
    ]
