"""Test that Python workers receive small batches regardless of how many documents a task processes."""

import gc
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    at,
    make_events_response,
    feature,
    create_feed_df,
    create_df,
    make_list_response,
    make_feed_message,
    responses_of,
    create_stored_df,
)
from tremorlake.functions import json_features, xml_lists
from tremorlake.functions.times import HOUR_MS
from tremorlake.plans.queries import RUN_AT
from tremorlake.query_index import discover_queries
from tremorlake.session import session_settings, register_module_by_value
from tremorlake.streaming.queries import POLL_CLOCKS

register_module_by_value(__name__)

MAX_BATCH_BYTES = 2_000_000
# Synthetic padding to inflate the document size.
FILLER = "x" * 200_000
DOCUMENTS_PER_CORE = 20
REPLY_SCHEMA = (
    "area_id bigint, asked_at bigint, window_start bigint, window_end bigint, page_no int, row_limit int, "
    "http_status int, content_type string, body string"
)


def checked(batch):
    if batch.nbytes > MAX_BATCH_BYTES:
        raise MemoryError(f"A batch of {batch.nbytes} bytes")
    return batch


@pytest.fixture(autouse=True)
def workers_refuse_large_batches(spark, monkeypatch):
    def with_size_check(decode):
        return lambda documents, *args: decode(checked(documents), *args)

    def checked_map_in_arrow(self, func, schema):
        return original_map_in_arrow(
            self, lambda batches: map(checked, func(map(checked, batches))), schema
        )

    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow
    monkeypatch.setattr(dataframe_class, "mapInArrow", checked_map_in_arrow)
    monkeypatch.setattr(
        json_features, "_split_batch", with_size_check(json_features._split_batch)
    )
    monkeypatch.setattr(
        xml_lists, "_entries_of_batch", with_size_check(xml_lists._entries_of_batch)
    )
    # Force a single task to read all files in a directory.
    with session_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


@pytest.fixture(scope="module")
def n_documents(spark):
    return DOCUMENTS_PER_CORE * spark.sparkContext.defaultParallelism


@pytest.fixture
def run(spark, tmp_path, n_documents):
    """Run a built-in query over large documents with two features each, one of which has a string timestamp."""

    def run_query(name, run_at=RUN_AT):
        start = run_at - HOUR_MS
        features = feature("a", time=start, mag=3.0), feature(
            "b", time="2024-01-01T01:00:00Z", remark=FILLER
        )
        events_response = make_events_response(*features, run_at=run_at)
        list_responses = [
            make_list_response("catalogs", FILLER, run_at=at("00:00") + i)
            for i in range(n_documents)
        ]
        request = {
            "asked_at": run_at,
            "window_start": start,
            "window_end": run_at,
            "page_no": 1,
            "row_limit": 9,
        }
        replies = [
            {**events_response, **request, "area_id": area_id, "http_status": 200}
            for area_id in range(n_documents)
        ]
        cursor = {"entity": "events", "incremental_column": "time", "last_value": start}
        tables = {
            "api_responses": responses_of(
                spark, *[events_response] * n_documents, *list_responses
            ),
            "window_replies": create_df(spark, REPLY_SCHEMA, replies).withColumn(
                "reply_id", col("area_id")
            ),
            "ingest_cursors": create_df(
                spark,
                "entity string, incremental_column string, last_value bigint",
                [cursor],
            ),
            "event_feed": create_feed_df(
                spark, make_feed_message(1, "a", published_at=start, mag=3.0)
            ),
            "stored_events": create_stored_df(spark),
            "stored_catalogs": create_df(spark, "catalog_name string", []),
            "stored_contributors": create_df(
                spark, "contributor_name string, extracted_at string", []
            ),
        }
        for table_name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{table_name}.parquet")
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_split_batch_frees_documents_without_garbage_collection():
    batch = pa.array(
        [make_events_response(feature("a", remark=FILLER))["body"].encode()]
    )
    gc.disable()
    tracemalloc.start()
    try:
        for _ in range(20):
            json_features._split_batch(batch)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < len(FILLER)


def test_schema_drift_is_detected_in_small_batches(spark, run, n_documents):
    assert (
        run("schema_drift_by_run").filter("column_name = 'remark'").first().n_filled
        == n_documents
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


@pytest.mark.parametrize(
    "name", ["response_classification", "property_schema_discovery"]
)
def test_responses_are_profiled_in_small_batches(run, n_documents, name):
    assert len(run(name).collect()) == (
        2 * n_documents if name == "response_classification" else 3
    )


def test_features_are_routed_in_small_batches(run, n_documents):
    route_counts = run("ingestion_time_fallback").groupBy("route").count()
    assert dict(route_counts.collect()) == {
        "event_time": n_documents,
        "rejected": n_documents,
    }


def test_quarantine_is_replayed_in_small_batches(run, n_documents):
    outcome_counts = run("quarantine_replay").groupBy("outcome").count()
    assert dict(outcome_counts.collect()) == {
        "recovered": 1,
        "superseded": n_documents - 1,
    }


def test_streamed_responses_are_ingested_in_small_batches(run, n_documents):
    assert [row.n_rows for row in run("stream_response_ingest").collect()] == [
        n_documents
    ]


def test_landing_latency_is_tracked_in_small_batches(run):
    assert [row.latency_ms for row in run("stream_landing_latency").collect()] == [
        HOUR_MS
    ]


def test_types_are_checked_in_small_batches(run, n_documents):
    assert run("lossy_value_quarantine").count() == n_documents


def test_hourly_summary_is_computed_in_small_batches(run):
    assert [
        (row.n_events, row.max_mag) for row in run("hourly_event_summary").collect()
    ] == [(1, 3.0)]


def test_landed_events_and_lists_are_ingested_in_small_batches(run, n_documents):
    loaded_counts = (
        run("bronze_ingest_run")
        .filter("status = 'ok'")
        .groupBy("dataset")
        .sum("batch_rows")
    )
    assert dict(loaded_counts.collect()) == {
        "events": n_documents,
        "catalogs": n_documents,
    }


def test_polls_fetch_and_decode_in_small_batches(run, n_documents, monkeypatch):
    monkeypatch.setattr("tremorlake.streaming.queries.POLL_CLOCKS", POLL_CLOCKS[:1])
    assert run("stream_live_polling", POLL_CLOCKS[0]).count() == n_documents


def test_live_ingest_fetches_and_decodes_in_small_batches(run, n_documents):
    assert run("live_ingest_run").count() == n_documents


def test_payload_files_are_written_and_loaded_in_small_batches(run, n_documents):
    assert (
        run("payload_files_load").filter("n_features = 2 AND n_loaded = 1").count()
        == n_documents
    )
