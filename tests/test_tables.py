import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.builders import (
    NAN,
    at,
    list_files_by_partition,
    create_stored_df,
    make_stored_row,
)
from tests.comparing import collect_rows, collect_values
from tremorlake.functions.times import HOUR_PARTITION_COLUMNS, instant
from tremorlake.plans.documents import load_payload_files
from tremorlake.session import create_local_dataframe, session_settings
from tremorlake.storage import write_text
from tremorlake.tables.export import export_geojson
from tremorlake.tables.summary import summarize_lake
from tremorlake.tables.table import Table

LAST_YEAR = instant("2023-12-31T23:59:59.999")


@pytest.fixture
def events(spark):
    return create_stored_df(
        spark,
        make_stored_row("a", LAST_YEAR),
        make_stored_row("b", at("00:10"), felt=3),
        make_stored_row("c", at("00:40")),
        make_stored_row("e", at("01:05"), felt=0),
    )


@pytest.fixture
def table(lake, events):
    table = lake.hourly_table()
    table.append(events)
    return table


def failing(df):
    return df.withColumn(
        "id", raise_error("the batch cannot be computed").cast("string")
    )


def test_missing_table_reads_as_none_or_empty(lake):
    table = lake.hourly_table()
    Path(table.path, "partition_year=2024").mkdir(parents=True)
    assert not table.exists()
    assert (
        table.read() is None
        and table.read_range(("2024",), ("2024",)) is None
        and table.files() is None
    )
    assert collect_rows(table.read_as("id string")) == []


def test_create_if_absent_keeps_existing_definition(lake, events):
    assert lake.hourly_table().create_if_absent(events.schema)
    assert not lake.table("events", partition_by=[]).create_if_absent("other string")
    table = Table(lake.spark, f"{lake.root}/bronze/seismic_api/events")
    assert table.read().dtypes == events.dtypes and table.read().isEmpty()
    assert (
        table.definition().partition_by == HOUR_PARTITION_COLUMNS
        and table.files().isEmpty()
    )
    assert set(table.definition().properties.values()) == {"interval 7 days"}


def test_existing_parquet_table_is_adopted_with_string_partition_columns(lake, events):
    table = lake.table("events")
    events.write.partitionBy(*HOUR_PARTITION_COLUMNS).parquet(table.path)
    assert not table.create_if_absent("other string")
    table.replace_partitions(
        create_stored_df(lake.spark, make_stored_row("f", at("01:30")))
    )
    assert collect_rows(table.read(), "id", "partition_hour") == [
        ("a", "23"),
        ("b", "00"),
        ("c", "00"),
        ("f", "01"),
    ]


def test_overwrite_rejects_non_table_directory(spark, tmp_path, events):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(Exception, match="notes.txt"):
        Table(spark, str(tmp_path)).overwrite(events)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_append_merges_schema_and_keeps_existing_files_and_duplicates(spark, table):
    files_before = list_files_by_partition(table)
    batch_df = (
        create_stored_df(spark, make_stored_row("c", at("00:40")))
        .drop("felt")
        .withColumnRenamed("id", "ID")
    )
    write_result = table.append(
        batch_df.withColumns({"alert": lit("green"), "mag": lit(4), "blank": lit(None)})
    )
    assert write_result == (1, {("2024", "01", "01", "00")})
    assert collect_rows(
        table.read().filter("partition_hour = '00'"), "id", "felt", "alert", "mag"
    ) == [
        ("b", 3, None, None),
        ("c", None, None, None),
        ("c", None, "green", 4.0),
    ]
    assert "blank" not in table.schema().names
    assert all(
        files <= list_files_by_partition(table)[hour]
        for hour, files in files_before.items()
    )


def test_append_rejects_lossy_cast(table, events):
    files_before = list_files_by_partition(table)
    with pytest.raises(Exception, match="felt is bigint and cannot hold 3.5"):
        table.append(events.withColumn("felt", lit(3.5)))
    assert list_files_by_partition(table) == files_before


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    files_before = list_files_by_partition(table)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
    ):
        table.replace_partitions(
            create_stored_df(
                spark,
                make_stored_row("d", at("00:50")),
                make_stored_row("f", at("02:00")),
            )
        )
    assert collect_values(table.read(), "id") == ["a", "d", "e", "f"]
    assert [
        hour
        for hour in files_before
        if list_files_by_partition(table)[hour] != files_before[hour]
    ] == ["2024/01/01/00"]


def test_overwrite_replaces_rows_partitions_and_schema(spark, table):
    narrow_df = create_stored_df(spark, make_stored_row("d", at("00:50"))).select(
        "id", *HOUR_PARTITION_COLUMNS
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(narrow_df)
    assert collect_rows(table.read()) == [("d", "2024", "01", "01", "00")]
    table.overwrite(narrow_df.withColumn("alert", lit("red")).limit(0))
    assert (
        table.read().isEmpty()
        and "alert" in table.read().columns
        and list_files_by_partition(table) == {}
    )


@pytest.mark.parametrize(
    "write", [Table.overwrite, Table.replace_partitions, Table.append]
)
def test_failing_batch_leaves_table_unchanged(table, events, write):
    state_before = list_files_by_partition(table), table.definition()
    with pytest.raises(Exception, match="cannot be computed"):
        write(table, failing(events).withColumn("alert", lit("red")))
    assert (list_files_by_partition(table), table.definition()) == state_before


def test_rejected_overwrite_does_not_block_later_writes(table, events):
    with pytest.raises(ValueError, match="partition_year"):
        table.overwrite(events.select("id"))
    table.append(events)
    assert table.read().count() == 8


def test_empty_batch_evolves_schema(table, events):
    table.delete_then_insert("false", events.withColumn("alert", lit("red")).limit(0))
    assert collect_values(table.read(), "alert") == [None] * 4


def test_delete_keeps_rows_where_predicate_is_null(table, events):
    files_before = list_files_by_partition(table)
    table.delete_then_insert("felt > 0", events.limit(0))
    assert collect_values(table.read(), "id") == ["a", "c", "e"]
    assert [
        hour
        for hour in files_before
        if list_files_by_partition(table)[hour] != files_before[hour]
    ] == ["2024/01/01/00"]


def test_delete_removes_empty_partitions_and_empty_parent_directories(spark, table):
    batch_df = create_stored_df(spark, make_stored_row("d", at("00:50"))).withColumn(
        "alert", lit("green")
    )
    table.delete_then_insert(
        (col("partition_year") == "2023") | (col("id") == "e"), batch_df
    )
    assert collect_rows(table.read(), "id", "alert") == [
        ("b", None),
        ("c", None),
        ("d", "green"),
    ]
    assert sorted(path.name for path in Path(table.path).rglob("partition_*")) == [
        "partition_day=01",
        "partition_hour=00",
        "partition_month=01",
        "partition_year=2024",
    ]


def test_single_delete_empties_partitions_across_parents_and_levels(spark, lake):
    df = spark.range(27).selectExpr(
        "id",
        "string(id div 9) AS a",
        "string(id div 3 % 3) AS b",
        "string(id % 3) AS c",
    )
    table = Table(spark, lake.path("bronze", "cube"), ["a", "b", "c"])
    delete_predicate = "a = '0' OR b = '0' OR c != '2'"
    table.append(df)
    table.delete_then_insert(delete_predicate, df.limit(0))
    assert collect_rows(table.read(), "id") == [(14,), (17,), (23,), (26,)]


def test_delete_then_insert_creates_and_updates_unpartitioned_table(lake, events):
    table = lake.table("flat")
    table.delete_then_insert("true", events)
    table.delete_then_insert("id <> 'a'", events.filter("id = 'e'"))
    assert collect_values(table.read(), "id") == ["a", "e"]


def test_supports_null_and_escaped_partition_values(spark, lake):
    table = lake.table("odd", ["part"])
    df = create_local_dataframe(
        spark, [(1, None), (2, "a/b=c %'"), (3, "plain")], "key int, part string"
    )
    table.append(df)
    table.delete_then_insert("key < 3", df.limit(0))
    assert collect_rows(table.read()) == [(3, "plain")] and list(
        list_files_by_partition(table)
    ) == ["plain"]


def test_upsert_matches_null_keys(spark, lake):
    table = lake.table("figures", ["bucket"])
    schema = "key string, value int, bucket int"
    table.upsert(
        create_local_dataframe(spark, [(None, 1, 0), ("a", 1, 0), ("b", 1, 1)], schema),
        ["key"],
    )
    table.upsert(
        create_local_dataframe(spark, [(None, 2, 0), ("c", 2, 2)], schema), ["key"]
    )
    assert collect_rows(table.read(), "key", "value") == [
        (None, 2),
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_read_range_prunes_partitions(table):
    df = table.read_range(("2023", "12", "31", "18"), ("2024", "01", "01", "00"))
    assert collect_values(df, "id") == ["a", "b", "c"]
    assert len(df.inputFiles()) == 2
    assert collect_values(table.read_range(("2024",), ("2024", "01")), "id") == [
        "b",
        "c",
        "e",
    ]


@pytest.mark.parametrize("whole_table", [False, True])
def test_next_writer_recovers_interrupted_write(spark, monkeypatch, table, whole_table):
    def crash_after_truncate(self, df, *_):
        df.limit(0).write.mode("overwrite").partitionBy(
            *HOUR_PARTITION_COLUMNS
        ).parquet(self.path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", crash_after_truncate)
        if whole_table:
            table.overwrite(table.read().filter("id <> 'b'"))
        else:
            partitions = [
                tuple(hour.split("/")) for hour in list_files_by_partition(table)
            ]
            table.rewrite_partitions(partitions, lambda df: df.filter("id <> 'b'"))
    assert list_files_by_partition(table) == {}
    journal_dir = Path(table.path).parent / "_journal"
    assert (
        Path(json.loads((journal_dir / "events.json").read_text())["rows"]).parent
        == journal_dir
    )

    Table(spark, table.path).append(
        create_stored_df(spark, make_stored_row("f", at("00:20")))
    )
    assert collect_values(table.read(), "id") == ["a", "c", "e", "f"]


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    table = lake.table("skewed", ["part"])
    columns = "md5(string(id)) AS text", "if(id % 100 = 0, 'cold', 'hot') AS part"
    df = spark.range(60_000, numPartitions=8).selectExpr(*columns)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"}
    ):
        table.append(df)
    assert len(list_files_by_partition(table)["hot"]) > 2


def test_cursors_are_monotonic_and_independent(lake):
    cursors = lake.cursors
    assert cursors.last_value("events") is None
    cursors.advance("events", "properties.time", 20)
    cursors.advance("other", "properties.updated", 5)
    cursors.advance("events", "time", 30)
    cursors.advance("events", "time", 25)
    expected = [("events", "properties.time", 30), ("other", "properties.updated", 5)]
    assert (
        cursors.last_value("events") == 30 and collect_rows(cursors.read()) == expected
    )
    cursors.compact()
    assert collect_rows(cursors.table.read()) == expected


def test_summary_reports_successful_writes_and_tolerates_unreadable_tables(
    lake, table, events
):
    lake.cursors.advance("events", "time", 50)
    table.upsert(events.limit(1), ["id"])
    with pytest.raises(Exception, match="cannot be computed"):
        table.overwrite(failing(events))
    write_text(
        lake.spark,
        f"{lake.table('contributors').path}/_table.json",
        "damaged on purpose",
    )
    missing_row, corrupt_row, events_row = collect_rows(
        summarize_lake(lake, ["events", "catalogs", "contributors"])
    )
    assert events_row == (
        "events",
        4,
        ",".join(HOUR_PARTITION_COLUMNS),
        3,
        2,
        "merge",
        None,
        50,
    )
    assert "does not exist" in missing_row[6] and "JSONDecodeError" in corrupt_row[6]


def test_exceeding_max_partitions_fails_without_modifying_table(
    table, events, monkeypatch
):
    state_before = list_files_by_partition(table), table.definition()
    monkeypatch.setattr("tremorlake.tables.partitions.MAX_PARTITIONS", 2)
    with pytest.raises(ValueError, match="more than 2 partitions"):
        table.delete_then_insert("true", events)
    assert (list_files_by_partition(table), table.definition()) == state_before


def test_geojson_export_paginates_newest_first_and_can_be_reloaded(
    spark, lake, tmp_path
):
    rows = [
        make_stored_row(
            "old",
            at("00:10"),
            mag=NAN,
            geometry="{'type': 'Point', 'coordinates': [1.5, None]}",
        ),
        make_stored_row("né", at("00:50"), mag=3.5),
        make_stored_row(None, at("00:30"), geometry="{'type': 'Po"),
        make_stored_row("undated", None, filed_at=at("00:00")),
    ]
    export_dir = tmp_path / "export"
    export_geojson(create_stored_df(spark, *rows), str(export_dir), page_size=3)

    documents = [
        json.loads(path.read_bytes())
        for path in export_dir.rglob("partition_hour=00/part-*")
    ]
    pages = {
        document["metadata"]["page"]: document["features"] for document in documents
    }
    ids_by_page = {
        page: [feature["id"] for feature in features]
        for page, features in pages.items()
    }
    assert ids_by_page == {1: ["né", None, "old"], 2: ["undated"]}
    assert [feature["geometry"] for feature in pages[1]] == [
        None,
        None,
        {"type": "Point", "coordinates": [1.5, None]},
    ]
    assert pages[1][2]["properties"] == {
        "time": at("00:10"),
        "updated": None,
        "mag": None,
        "felt": None,
    }

    load_payload_files(lake, str(export_dir), run_at=0)
    reloaded = collect_rows(lake.hourly_table().read(), "id", "time", "mag")
    assert reloaded == [
        (None, at("00:30"), None),
        ("né", at("00:50"), 3.5),
        ("old", at("00:10"), None),
    ]
