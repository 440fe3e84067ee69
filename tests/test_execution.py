"""Tests for physical plan properties and scratch directory behaviour that matter on a cluster."""

import re
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tremorlake import storage
from tremorlake.analytics import queries as analytics
from tremorlake.functions.times import DAY_MS
from tremorlake.inputs import read_input
from tremorlake.plans.backfill import source_by_day
from tremorlake.plans.incremental import TableSource
from tremorlake.query_index import discover_queries
from tremorlake.scratch import IterationStore, materialize, scratch_root, staged
from tremorlake.session import session_settings
from tremorlake.sources.features import (
    EVENT_PROPERTIES,
    flatten_features,
    unnest_features,
)
from tremorlake.sources.feed import FeedSource
from tremorlake.sources.request import TimeWindow
from tremorlake.sources.responses import decode_event_responses, decode_list_responses


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_events_are_decoded_with_one_split_one_parse_and_no_shuffle(
    spark, data_dir, plan_of
):
    decoded_df = decode_event_responses(
        read_input(spark, data_dir, "api_responses")
    ).filter("status = 'ok'")
    plan = plan_of(
        flatten_features(unnest_features(decoded_df, []), EVENT_PROPERTIES, []).filter(
            "time > 0 AND mag > 3"
        )
    )
    assert plan.count("parseJson") == 1
    assert (
        len(re.findall(r"^\(\d+\) \w+Python", plan, re.MULTILINE)) == 1
        and "Exchange" not in plan
    )
    assert "EqualTo(endpoint,query)" in plan


def test_filter_on_decoded_lists_evaluates_udf_once(spark, data_dir, plan_of):
    plan = plan_of(
        decode_list_responses(read_input(spark, data_dir, "api_responses")).filter(
            "status = 'ok'"
        )
    )
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_feed_source_pushes_window_to_wide_scan_and_prunes_columns_elsewhere(
    spark, data_dir, plan_of
):
    plan = plan_of(
        FeedSource(read_input(spark, data_dir, "event_feed"))(
            TimeWindow(1000, 2000), 3000
        )
    )
    wide_scan, *narrow_scans = re.findall(r"PushedFilters: .*\nReadSchema: .*", plan)
    assert (
        "GreaterThanOrEqual(properties.time,1000)" in wide_scan
        and "remark" in wide_scan
    )
    assert narrow_scans and not any(
        "remark" in scan or "geometry" in scan for scan in narrow_scans
    )


def test_daily_top_events_prunes_columns_and_reduces_rows_before_each_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(analytics.strongest_events_per_day(spark, data_dir))
    assert "partial_max_by" in plan and re.search(r"row_number\(\), 3, Partial", plan)
    assert not re.search("ReadSchema: .*(remark|geometry)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "newest_events_request",
        "approx_busiest_cells",
        "hourly_volume_anomalies",
        "cross_catalog_duplicates",
        "table_summary",
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, data_dir, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, data_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_timestamp_window_filter_is_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(
        TableSource(read_input(spark, data_dir, "events"), "ts")(TimeWindow(0, 999), 0)
    )
    assert (
        "GreaterThanOrEqual(ts,1970-01-01T00:00)" in plan
        and "LessThan(ts,1970-01-01T00:00:01)" in plan
    )


def test_backfill_step_prunes_day_partitions(spark, plan_of):
    with source_by_day(
        spark.range(-3 * DAY_MS, 9 * DAY_MS, DAY_MS // 2).toDF("time")
    ) as source:
        batch_df = source(TimeWindow(0, 2 * DAY_MS - 1), 0)
        assert re.search(
            r"PartitionFilters: .*day_start#\d+L >= 0.*day_start#\d+L <= 172799999",
            plan_of(batch_df),
        )
        assert batch_df.count() == 4


def test_iteration_store_deletes_previous_result(spark):
    iteration_store = IterationStore()
    first_df = iteration_store.store(spark.range(3))
    first_dir = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    assert (
        iteration_store.store_counted(first_df.filter("id > 0"))[1] == 2
        and not first_dir.exists()
    )


def test_join_with_materialized_aggregate_splits_skewed_partition(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    simulated_large_table_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    with session_settings(spark, simulated_large_table_conf):
        joined_df = skewed_df.join(
            materialize(skewed_df.groupBy("key").count()), "key"
        ).agg(F.max("text"), F.max("count"))
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert (
            staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            and staged_df.count() == 3
        )
    assert not staging_dir.exists()


def test_write_text_overwrites_file_when_plain_rename_fails(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "note.txt"
    local_fs, hadoop_path = storage.hadoop_path(spark, str(path))
    no_rename_fs = SimpleNamespace(
        create=local_fs.create,
        getUri=local_fs.getUri,
        getConf=local_fs.getConf,
        rename=lambda *_: False,
    )
    monkeypatch.setattr(
        storage, "_without_checksums", lambda *_: (no_rename_fs, hadoop_path)
    )
    for text in ("old", "new"):
        storage.write_text(spark, str(path), text)
    assert path.read_text() == "new"


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with ExitStack() as first_context:
        first_context.enter_context(session_settings(spark, {key: "7"}))
        with session_settings(spark, {key: "7"}):
            first_context.close()
            assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None


def test_session_settings_are_restored_on_exit(spark):
    keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    )
    original_values = [spark.conf.get(key, None) for key in keys]
    with session_settings(spark, dict.fromkeys(keys, "7")):
        assert [spark.conf.get(key) for key in keys] == ["7", "7"]
    assert [spark.conf.get(key, None) for key in keys] == original_values
