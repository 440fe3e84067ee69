from contextlib import nullcontext

import pytest

from tests.builders import (
    FakeTransport,
    at,
    list_files_by_partition,
    make_events_response,
    feature,
    make_list_response,
    responses_of,
)
from tests.comparing import collect_rows, collect_values
from tremorlake import cli
from tremorlake.functions.times import instant
from tremorlake.maintenance.replay import replay_quarantine
from tremorlake.plans import landed
from tremorlake.plans.areas import AreaLoad, rebuild_areas
from tremorlake.plans.documents import load_with_time_fallback
from tremorlake.plans.incremental import IncrementalLoad, LoadFailedError
from tremorlake.plans.landed import ingest_landed_runs, rebuild_events
from tremorlake.plans.live import ServiceSource, landing_table, run_ingestion
from tremorlake.plans.lookups import refresh_lookup
from tremorlake.plans.quarantine import FAILED_DOCUMENTS, REJECTED_FEATURES
from tremorlake.plans.windows import ResumePolicy
from tremorlake.session import create_local_dataframe
from tremorlake.sources.request import TimeWindow
from tremorlake.sources.responses import CONTRIBUTORS
from tremorlake.sources.service import Service
from tremorlake.tables.lake import Lake
from tremorlake.tables.table import Table

FIRST = at("06:00")
SECOND = at("12:00")
THIRD = at("18:00")

LIVE_EVENTS = (
    feature("early", time=at("00:10"), mag=4),
    feature("on the hour", time=at("01:00"), mag=3.5),
    feature("weak", time=at("01:10"), mag=1.0),
    feature("later", time=at("01:50"), mag=2.5, tsunami=True),
)


@pytest.fixture(scope="module")
def three_runs(spark):
    return responses_of(
        spark,
        make_list_response("catalogs", "aa", "bb", run_at=FIRST),
        make_list_response("contributors", "x", run_at=FIRST),
        make_events_response(
            feature("a", time=at("01:00")),
            feature("b", time=at("02:00")),
            feature("undated"),
            run_at=FIRST,
        ),
        make_list_response("catalogs", "superseded", run_at=SECOND),
        make_list_response("catalogs", run_at=SECOND),
        make_events_response(feature("partial", time=at("01:30")), run_at=SECOND),
        make_events_response(http_status=503, run_at=SECOND),
        make_list_response("contributors", "x", "y", "z", run_at=THIRD),
        make_events_response(
            *[feature("c", time=at("02:30"), alert="red")] * 2, run_at=THIRD
        ),
    )


def read_lake_contents(lake):
    return (
        collect_values(lake.table("catalogs").read(), "catalog_name"),
        collect_rows(lake.table("contributors").read()),
        collect_rows(lake.hourly_table().read(), "id", "alert"),
        lake.cursors.last_value("events"),
        collect_rows(
            lake.run_log.read(),
            "run_seq",
            "entity",
            "status",
            "row_count",
            "last_value",
        ),
    )


def test_batch_ingestion_of_landed_runs_matches_sequential_ingestion(
    spark, lake, three_runs
):
    report = ingest_landed_runs(lake, three_runs)
    assert collect_rows(
        report.outcomes,
        "run_at",
        "entity",
        "status",
        "row_count",
        "table_rows",
        "all_ok",
    ) == [
        (FIRST, "catalogs", "ok", 2, 2, True),
        (FIRST, "contributors", "ok", 1, 1, True),
        (FIRST, "events", "ok", 2, 2, True),
        (SECOND, "catalogs", "empty", 0, 2, False),
        (SECOND, "contributors", "failed", 0, 1, False),
        (SECOND, "events", "failed", 0, 2, False),
        (THIRD, "catalogs", "failed", 0, 2, False),
        (THIRD, "contributors", "ok", 3, 3, False),
        (THIRD, "events", "ok", 2, 3, False),
    ]
    assert collect_rows(
        lake.quarantine(REJECTED_FEATURES).read(), "response_id", "feature_index"
    ) == [(3, 2)]
    assert collect_rows(
        lake.quarantine(FAILED_DOCUMENTS).read(), "response_id", "reason"
    ) == [(7, "http_error")]

    sequential_lake = Lake.in_scratch(spark)
    reports = [
        ingest_landed_runs(sequential_lake, three_runs.filter(f"run_at = {run_at}"))
        for run_at in (FIRST, SECOND, THIRD)
    ]
    assert [report.not_ok for report in reports] == [
        [],
        ["catalogs", "contributors", "events"],
        ["catalogs"],
    ]
    assert read_lake_contents(sequential_lake) == read_lake_contents(lake)


def test_write_failure_does_not_block_other_datasets(lake, three_runs, monkeypatch):
    def raise_write_error(*_):
        raise OSError("the table is read-only")

    monkeypatch.setattr(landed, "replace_lookup", raise_write_error)
    report = ingest_landed_runs(lake, three_runs.filter(f"run_at = {FIRST}"))
    assert report.not_ok == ["catalogs", "contributors"]
    assert collect_values(report.outcomes, "table_rows") == [0, 0, 2]
    assert collect_values(lake.hourly_table().read(), "id") == ["a", "b"]


def test_rebuild_skips_incomplete_runs_and_is_idempotent(lake, three_runs):
    rebuild_events(lake, three_runs)
    assert collect_rows(rebuild_events(lake, three_runs)) == [
        (SECOND, 1, ["http_error"])
    ]
    assert collect_values(lake.hourly_table().read(), "id") == ["a", "c", "c"]
    assert lake.cursors.last_value("events") == at("02:30")
    assert lake.quarantine(REJECTED_FEATURES).read().count() == 1


def test_empty_or_failed_refresh_preserves_lookup_table(spark, lake):
    responses = [
        make_list_response("contributors", " x ", "", run_at=FIRST + 999),
        make_list_response("contributors", run_at=SECOND),
    ]
    assert (
        refresh_lookup(lake, CONTRIBUTORS, responses_of(spark, *responses)).row_count
        == 2
    )
    table = lake.table("contributors")
    files_before = list_files_by_partition(table)
    assert (
        refresh_lookup(lake, CONTRIBUTORS, responses_of(spark, responses[1])).status
        == "empty"
    )
    assert (
        refresh_lookup(
            lake, CONTRIBUTORS, responses_of(spark, responses[0] | {"http_status": 500})
        ).status
        == "failed"
    )
    assert refresh_lookup(lake, CONTRIBUTORS, responses_of(spark)).status == "failed"
    assert list_files_by_partition(table) == files_before
    assert collect_rows(table.read()) == [
        (None, "2024-01-01T06:00:00"),
        (" x ", "2024-01-01T06:00:00"),
    ]


def test_batches_without_event_time_do_not_overwrite_partition_or_advance_cursor(
    spark, lake
):
    dated_response = make_events_response(
        feature("real", time=at("12:05")),
        feature("null time", time=None),
        run_at=at("12:30"),
    )
    undated_response = make_events_response(
        feature("timeless", mag=3.0), response_id=9, run_at=at("12:30")
    )
    routes_df = load_with_time_fallback(
        lake, responses_of(spark, dated_response, undated_response)
    )
    assert collect_rows(routes_df, "route", "partition_hour", "batch_last_value") == [
        ("event_time", "12", at("12:05")),
        ("fallback", "12", None),
        ("rejected", None, at("12:05")),
    ]
    load_with_time_fallback(lake, responses_of(spark, undated_response))
    assert collect_values(lake.hourly_table().read(), "id") == ["real", "timeless"]
    assert lake.cursors.last_value("events") == at("12:05")
    assert lake.quarantine(REJECTED_FEATURES).read().count() == 1


def test_live_ingestion_skips_window_with_failed_slice(lake):
    service = Service(
        FakeTransport(LIVE_EVENTS, failing=("catalogs", "starttime=2024-01-01T01")),
        slice_hours=1,
    )
    report = run_ingestion(lake, service, at("02:00"), ResumePolicy(lookback_hours=2))
    assert report.not_ok == ["catalogs", "events"]
    assert (
        not lake.hourly_table().exists() and lake.cursors.last_value("events") is None
    )
    assert lake.table("contributors").read().count() == 2
    assert collect_values(
        landing_table(lake).read().filter("error IS NOT NULL"), "error"
    ) == ["timeout", "timeout"]


def test_ingestion_recovers_from_interrupted_first_landing_write(lake, monkeypatch):
    service = Service(FakeTransport(LIVE_EVENTS), max_parallel=2)
    original_save = Table._save

    def crash_after_data_write(table, definition):
        if list_files_by_partition(table):
            raise KeyboardInterrupt
        original_save(table, definition)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_save", crash_after_data_write)
        run_ingestion(lake, service, at("01:55"))
    assert run_ingestion(lake, service, at("02:00")).all_ok
    assert dict(landing_table(lake).read().dtypes)["run_at"] == "bigint"


@pytest.mark.parametrize("takes_offsets", [True, False])
def test_single_second_exceeding_row_limit_loads_all_or_nothing(lake, takes_offsets):
    burst_events = tuple(
        feature(str(n), time=at("01:00") + 1 + n, mag=3.0) for n in range(5)
    )
    service = Service(
        FakeTransport(burst_events, takes_offsets=takes_offsets),
        row_limit=2,
        max_parallel=1,
    )
    with nullcontext() if takes_offsets else pytest.raises(LoadFailedError):
        IncrementalLoad(lake, ServiceSource(lake, service)).run_window(
            TimeWindow(at("01:00"), at("01:00:02")), FIRST
        )
    skipped_runs_df = rebuild_events(lake, landing_table(lake).read(), sliced=True)
    assert collect_values(lake.hourly_table().read_as("id string"), "id") == (
        list("01234") if takes_offsets else []
    )
    assert collect_values(skipped_runs_df, "reasons") == (
        [] if takes_offsets else [["cut_short"]]
    )


def test_failed_slice_holds_area_cursor_without_blocking_other_hours_or_areas(
    spark, lake
):
    areas = [(1, 9, "zone=north"), (2, 8, "zone=south")]
    areas = create_local_dataframe(
        spark, areas, "collector_id bigint, row_limit int, area_query string"
    )

    def run_area_load(*failing_requests):
        service = Service(FakeTransport(LIVE_EVENTS, failing_requests), max_parallel=1)
        outcome = (
            AreaLoad(lake, service, areas, ResumePolicy(lookback_hours=2))
            .run(at("02:00"))
            .outcome
        )
        return outcome.status, collect_values(
            lake.hourly_table().read(), "collector_id"
        )

    south_first_hour_query = (
        "endtime=2024-01-01T01:00:00&minmagnitude=2.5&orderby=time&limit=8&zone=south"
    )
    assert run_area_load(south_first_hour_query) == ("failed", [1, 1, 1, 2, 2])
    assert collect_values(lake.cursors.read(), "last_value") == [
        at("00:00"),
        at("01:50"),
    ]
    assert run_area_load() == ("ok", [1, 1, 1, 2, 2, 2])
    loaded_rows = collect_rows(lake.hourly_table().read())
    rebuild_areas(lake)
    assert collect_rows(lake.hourly_table().read()) == loaded_rows


def test_retry_and_rebuild_do_not_create_duplicates(lake):
    load = IncrementalLoad(
        lake, ServiceSource(lake, Service(FakeTransport(LIVE_EVENTS), max_parallel=1))
    )
    assert load.run(at("02:00")).window != load.run(at("02:00")).window
    rebuild_events(lake, landing_table(lake).read(), sliced=True)
    assert collect_values(lake.hourly_table().read(), "id") == [
        "early",
        "later",
        "on the hour",
    ]


@pytest.mark.parametrize("load", [rebuild_events, load_with_time_fallback])
def test_future_dated_event_is_stored_without_advancing_cursor(spark, lake, load):
    event_times = [-(2**63), at("01:00"), instant("2030-01-01"), at("01:00") * 10**6]
    load(
        lake,
        responses_of(
            spark,
            make_events_response(*[feature("a", time=time) for time in event_times]),
        ),
    )
    assert collect_values(lake.hourly_table().read(), "time") == event_times
    assert lake.cursors.last_value("events") == at("01:00")


def test_replay_interrupted_after_append_does_not_create_duplicates(
    spark, lake, monkeypatch
):
    iso_time_features = [
        feature("a", time="2024-01-01T03:00:00Z", mag=mag) for mag in (3.0, 4.0)
    ]
    rebuild_events(
        lake,
        responses_of(
            spark,
            make_events_response(
                feature("b", time=1), *iso_time_features, feature("c", time="soon")
            ),
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "replace_keys", None)
        replay_quarantine(lake)
    assert collect_values(replay_quarantine(lake), "outcome") == [
        "already_stored",
        "already_stored",
        "unresolved",
    ]
    stored_rows = collect_rows(
        lake.hourly_table().read(), "id", "time", "mag", "partition_hour"
    )
    assert stored_rows == [("a", at("03:00"), 4.0, "03"), ("b", 1, None, "00")]
    assert collect_values(
        lake.quarantine(REJECTED_FEATURES).read(), "feature_index"
    ) == [3]


def test_cli_ingests_backfills_rebuilds_and_maintains(
    lake, monkeypatch, tmp_path, capsys
):
    monkeypatch.setattr(
        cli, "HttpTransport", lambda base_url: FakeTransport(LIVE_EVENTS)
    )
    settings_path = tmp_path / "settings.txt"
    settings_path.write_text(
        f"--lake={lake.root}\n--base-url=https://quakes.example\n--slice-hours=1\n--max-parallel=2"
    )
    events_table = lake.hourly_table()
    expected = [("early", 4.0, None), ("later", 2.5, True), ("on the hour", 3.5, None)]

    assert (
        cli.main(
            [
                "backfill",
                f"@{settings_path}",
                "--since=2024-01-01",
                "--run-at=2024-01-01T01:30",
            ]
        )
        == 0
    )
    assert collect_values(events_table.read(), "id") == ["early", "on the hour"]
    assert cli.main(["ingest", f"@{settings_path}", "--run-at=2024-01-01T02:00"]) == 0
    assert collect_rows(events_table.read(), "id", "mag", "tsunami") == expected
    assert str(at("01:50")) in capsys.readouterr().out

    assert cli.main(["rebuild", f"--lake={lake.root}"]) == 0
    assert collect_rows(events_table.read(), "id", "mag", "tsunami") == expected
    assert cli.main(["maintain", f"--lake={lake.root}", "--repair"]) == 0
    assert collect_rows(events_table.read(), "id", "mag", "tsunami") == expected
    assert lake.cursors.last_value("events") == at("01:50")
    assert (
        cli.main(["describe", f"--lake={lake.root}"]) == 0
        and "compact" in capsys.readouterr().out
    )


def test_cli_accepts_endpoint_and_folder_overrides_and_tolerates_summary_failure(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda base_url: FakeTransport(LIVE_EVENTS, failing=("query",)),
    )
    monkeypatch.setattr(cli, "summarize_lake", None)
    overrides = [
        "--endpoint=query=search",
        "--endpoint=catalogs=v2/names",
        "--folder=bronze=raw",
        "--folder=events=quakes",
    ]
    assert (
        cli.main(
            [
                "ingest",
                f"--lake={lake.root}",
                "--base-url=u",
                "--run-at=2024-01-01T02:00",
                *overrides,
            ]
        )
        == 0
    )
    assert Table(spark, f"{lake.root}/raw/seismic_api/quakes").read().count() == 3
    paths = {
        request.partition("?")[0]
        for request in collect_values(landing_table(lake).read(), "request")
    }
    assert paths == {"search", "v2/names", "contributors"}


def test_cli_writes_predefined_query_output(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "summary")
    assert (
        cli.main(["query", "table_summary", data_dir, f"--output={output_path}"]) == 0
    )
    assert collect_values(spark.read.parquet(output_path), "entity") == [
        "catalogs",
        "contributors",
        "events",
    ]


def test_cli_returns_nonzero_exit_code_for_empty_dataset(lake, monkeypatch):
    monkeypatch.setattr(cli, "HttpTransport", lambda base_url: FakeTransport(()))
    assert (
        cli.main(
            [
                "ingest",
                f"--lake={lake.root}",
                "--base-url=https://quakes.example",
                "--max-parallel=2",
            ]
        )
        == 1
    )
    statuses = dict(collect_rows(lake.run_log.read(), "entity", "status"))
    assert statuses == {"catalogs": "ok", "contributors": "ok", "events": "empty"}
