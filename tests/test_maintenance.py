import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, md5, spark_partition_id

from tests.builders import (
    NAN,
    at,
    list_files_by_partition,
    make_feed_message,
    create_stored_df,
    make_stored_row,
    versions_of,
)
from tests.comparing import collect_rows, collect_values
from tremorlake.maintenance.compaction import compact
from tremorlake.maintenance.duplicates import remove_duplicates
from tremorlake.maintenance.geometry import migrate_geometry
from tremorlake.maintenance.repair import (
    move_misfiled_rows,
    reconcile,
    repair_lost_hours,
)
from tremorlake.maintenance.upsert import merge_events
from tremorlake.session import create_local_dataframe
from tremorlake.tables.table import Table


def create_table(lake, *rows):
    table = lake.hourly_table()
    table.append(create_stored_df(lake.spark, *rows))
    return table


def get_unchanged_hours(table, files_before):
    return sorted(
        partition[-2:]
        for partition, files in list_files_by_partition(table).items()
        if files_before.get(partition) == files
    )


def test_merge_updates_deletes_and_inserts_events_idempotently(spark, lake):
    table = create_table(
        lake,
        *[make_stored_row("moved", at("01:00"), updated=1)] * 2,
        make_stored_row("withdrawn", at("02:00"), updated=None),
        make_stored_row(None, at("02:10")),
        make_stored_row("same", at("03:00"), updated=5),
    )
    versions_df = versions_of(
        spark,
        make_feed_message(
            1, "moved", time=at("04:00"), updated=2, mag=3.0, alert="red"
        ),
        make_feed_message(2, "moved", time=None, updated=3, mag=3.0),
        make_feed_message(
            3, "withdrawn", time=at("02:00"), updated=1, mag=3.0, status="deleted"
        ),
        make_feed_message(4, "same", time=at("05:00"), updated=5, mag=3.0),
        make_feed_message(5, "new", time=at("04:30"), mag=2.5),
        make_feed_message(6, "unmeasured", time=at("06:00"), mag=NAN),
    )
    columns = ["time", "updated", "mag", "status", "alert"]
    files_before = list_files_by_partition(table)
    merge_events(table, versions_df, columns, at("12:00"))
    assert collect_rows(table.read(), "id", "partition_hour", "alert") == [
        (None, "02", None),
        ("moved", "04", "red"),
        ("new", "04", None),
        ("same", "03", None),
    ]
    assert get_unchanged_hours(table, files_before) == [
        "03"
    ] and "2024/01/01/01" not in list_files_by_partition(table)

    files_after_merge = list_files_by_partition(table)
    merge_events(table, versions_df, columns, at("13:00"))
    assert list_files_by_partition(table) == files_after_merge


def test_deduplication_rewrites_only_affected_partitions(lake):
    table = create_table(
        lake,
        make_stored_row("revised", at("01:00"), updated=None),
        make_stored_row("revised", at("02:00"), updated=1, felt=7),
        *[make_stored_row("replayed", at("03:00"))] * 3,
        *[make_stored_row(None, at("03:10"))] * 2,
    )
    files_before = list_files_by_partition(table)
    assert collect_rows(remove_duplicates(table)) == [("replayed", 2), ("revised", 1)]
    assert collect_rows(table.read(), "id", "felt") == [
        (None, None),
        (None, None),
        ("replayed", None),
        ("revised", 7),
    ]
    assert get_unchanged_hours(table, files_before) == ["02"]


def test_reconciliation_reports_first_matching_finding_per_event(spark):
    ids = ("missing", "doubled", "stale", "fine")
    versions_df = versions_of(
        spark,
        *[
            make_feed_message(n, event_id, time=1, mag=3.0)
            for n, event_id in enumerate(ids)
        ],
        make_feed_message(8, "unmeasured", time=1, mag=NAN),
    )
    stored_df = create_stored_df(
        spark,
        *[make_stored_row("doubled", 1, mag=9.0), make_stored_row("unknown", 1)] * 2,
        make_stored_row("stale", 1, mag=3.0, updated=0),
        make_stored_row("fine", 1, mag=3.0),
        make_stored_row("unmeasured", 1, mag=None),
        make_stored_row(None, 1),
    )
    assert collect_rows(
        reconcile(versions_df, stored_df, col("mag") >= 2.5), "id", "finding"
    ) == [
        ("doubled", "duplicated"),
        ("missing", "missing"),
        ("stale", "stale"),
        ("unknown", "unknown"),
    ]


def test_repair_lost_hours_is_idempotent(spark, lake):
    stored_times = {"a": "01:00", "b": "02:00", "surplus": "02:10"}
    table = create_table(
        lake,
        *[
            make_stored_row(event_id, at(time_str))
            for event_id, time_str in stored_times.items()
        ],
    )
    expected_times = {
        "a": "01:00",
        "b": "02:00",
        "lost": "02:30",
        "whole hour": "03:00",
    }
    expected_df = create_local_dataframe(
        spark,
        [(event_id, at(time_str)) for event_id, time_str in expected_times.items()],
        "id string, time bigint",
    )
    files_before = list_files_by_partition(table)
    assert [
        row[3:] for row in collect_rows(repair_lost_hours(table, expected_df, 0))
    ] == [("02", 1, 2, 2), ("03", 1, 0, 1)]
    assert get_unchanged_hours(table, files_before) == ["01"]
    assert collect_rows(repair_lost_hours(table, expected_df, 0)) == []


def test_moves_rows_to_correct_partition_unless_event_time_is_null(lake):
    table = create_table(
        lake,
        *[make_stored_row(None, at("02:00"), filed_at=at("01:00"))] * 2,
        make_stored_row("at home", at("02:30")),
        make_stored_row("undated", None, filed_at=at("03:00")),
    )
    files_before = list_files_by_partition(table)
    assert [row[3:] for row in collect_rows(move_misfiled_rows(table))] == [
        ("01", 2, 2, 0, 0),
        ("02", 1, 0, 2, 3),
    ]
    assert get_unchanged_hours(table, files_before) == [
        "03"
    ] and "2024/01/01/01" not in list_files_by_partition(table)
    assert collect_rows(move_misfiled_rows(table)) == []


def test_geometry_migrates_in_place_and_malformed_values_are_quarantined(lake):
    # The truncated geometry string is synthetic test data.
    raw_geometries = {
        "broken": "{'type': 'Po",
        "missing": "None",
        "ok": "{'coordinates': [1, None]}",
    }
    table = create_table(
        lake,
        *[
            make_stored_row(event_id, at("01:00"), geometry=text)
            for event_id, text in raw_geometries.items()
        ],
    )
    quarantine = lake.quarantine("geometry")
    migrate_geometry(table.read(), table, quarantine)
    assert collect_rows(table.read(), "geometry_state", "geometry", "longitude") == [
        ("broken", None, None),
        ("missing", None, None),
        ("ok", '{"coordinates": [1, null]}', 1.0),
    ]
    assert collect_values(quarantine.read(), "original_geometry") == [
        raw_geometries["broken"]
    ]


def test_interrupted_compaction_can_be_rerun_and_skips_compacted_partitions(
    spark, lake, monkeypatch
):
    table = create_table(
        lake, make_stored_row("a", at("01:00")), make_stored_row("b", at("02:00"))
    )
    table.append(
        create_stored_df(spark, make_stored_row("a", at("01:00"))).withColumn(
            "alert", lit("red")
        )
    )
    rows_before = collect_rows(table.read())
    files_before = list_files_by_partition(table)
    original_write = Table._write

    def crash_after_one_row(self, df, *args):
        original_write(self, df.limit(1), *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", crash_after_one_row)
        compact(table)
    compact(table)
    assert collect_rows(table.read()) == rows_before
    assert [len(files) for files in list_files_by_partition(table).values()] == [
        1,
        1,
    ] and get_unchanged_hours(table, files_before) == ["02"]


def test_large_partition_compacts_into_multiple_files(spark, lake):
    table = lake.table("flat")
    table.append(
        spark.range(20_000, numPartitions=20).select(
            md5(col("id").cast("string")).alias("text")
        )
    )
    stats_before = compact(table, target_bytes=120_000).first()
    assert (
        1
        < len(list_files_by_partition(table)[""])
        <= math.ceil(stats_before.n_bytes / 120_000)
        < stats_before.n_files
    )
    assert table.read().distinct().count() == 20_000


@pytest.fixture
def uneven_table(spark, lake):
    """Create a skewed table: ten hourly partitions of about 70 kB and ten of a few rows, each with two files."""
    table = lake.table("uneven", ["hour"])
    hour_expr = "lpad(if(id < 20000, id % 10, 10 + id % 10), 2, '0') AS hour"
    df = spark.range(20_040).selectExpr(
        "id div 10 % 2 AS batch", "md5(string(id)) AS text", hour_expr
    )
    for batch_id in range(2):
        table.append(df.filter(col("batch") == batch_id))
    return table


@pytest.mark.parametrize("n_direct", [0, 3, 10])
def test_compaction_uses_one_task_per_large_partition_and_skips_shuffle_for_largest(
    uneven_table, monkeypatch, capsys, n_direct
):
    rows_before = collect_rows(uneven_table.read())
    original_write = Table._write
    large_partitions_per_task = []

    def spy_on_write(self, df, definition, mode, overwrite_mode, arrange):
        repartitioned_df = arrange(df)
        repartitioned_df.explain()
        task_hour_pairs = set(
            repartitioned_df.select(spark_partition_id(), "hour").collect()
        )
        large_partitions_per_task.extend(
            Counter(
                task_id for task_id, hour in task_hour_pairs if hour < "10"
            ).values()
        )
        return original_write(self, df, definition, mode, overwrite_mode, arrange)

    monkeypatch.setattr(Table, "_write", spy_on_write)
    monkeypatch.setattr(
        "tremorlake.maintenance.compaction.MAX_DIRECT_MERGES", n_direct, raising=False
    )
    compact(uneven_table, target_bytes=100_000)
    assert (
        large_partitions_per_task == [1] * 10
        and capsys.readouterr().out.count("Coalesce 1") == n_direct
    )
    assert collect_rows(uneven_table.read()) == rows_before
    assert [len(files) for files in list_files_by_partition(uneven_table).values()] == [
        1
    ] * 20


def test_interrupted_compaction_of_large_partitions_can_be_rerun(
    spark, uneven_table, monkeypatch
):
    rows_before = collect_rows(uneven_table.read())
    original_write = Table._write

    def crash_after_one_row(self, df, *args):
        original_write(self, df.limit(1), *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", crash_after_one_row)
        compact(uneven_table, target_bytes=100_000)
    compact(uneven_table, target_bytes=100_000)
    assert collect_rows(uneven_table.read()) == rows_before
    assert [len(files) for files in list_files_by_partition(uneven_table).values()] == [
        1
    ] * 20
    assert spark.read.option("mergeSchema", "true").parquet(
        uneven_table.path
    ).columns == ["batch", "text", "hour"]
