"""Test the predefined queries that SQL cannot express against Python reference implementations on the sample tables."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tremorlake.functions.times import format_millis
from tremorlake.monitoring import queries as monitoring
from tremorlake.plans import queries as plans
from tremorlake.sources import queries as sources
from tremorlake.streaming import queries as streaming

LIST_ENDPOINTS = ("catalogs", "contributors")


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def decode(response):
    """Parse a response and return its format, failure reason and items."""
    content_type = response["content_type"] or ""
    body = response["body"] or ""
    if response["http_status"] is None or response["http_status"] >= 400:
        return None, "http_error" if response["http_status"] else "no_response", None
    is_json = "application/json" in content_type
    if not (is_json or "xml" in content_type or body.lstrip().startswith("<")):
        return None, "unknown_format", None
    body_format = "json" if is_json else "xml"
    try:
        document = json.loads(body) if is_json else ElementTree.fromstring(body)
    except (ValueError, ElementTree.ParseError):
        return body_format, "parse_error", None
    if not isinstance(
        document, dict if response["endpoint"] == "query" else ElementTree.Element
    ):
        return body_format, "wrong_format", None
    if is_json:
        return body_format, None, document.get("features") or []
    tag = response["endpoint"].capitalize()[:-1]
    return (
        body_format,
        None,
        [entry.text for child in document for entry in child.iter(tag)],
    )


@pytest.fixture(scope="module")
def responses(data_dir):
    """Return all responses in run order, with `format`, `reason` and `items` added."""
    rows = sorted(
        table(data_dir, "api_responses"), key=itemgetter("run_at", "response_id")
    )
    return [
        row | dict(zip(("format", "reason", "items"), decode(row), strict=True))
        for row in rows
    ]


@pytest.fixture(scope="module")
def messages(data_dir):
    null_properties = dict.fromkeys(("time", "updated", "mag"))
    return [
        row | (row["properties"] or null_properties)
        for row in table(data_dir, "event_feed")
    ]


def get_expected_status(items):
    return "failed" if items is None else "ok" if items else "empty"


def count_items(items):
    return None if items is None else len(items)


def get_latest_list_response(responses, endpoint):
    return [
        response
        for response in responses
        if response["endpoint"] == endpoint and response["items"]
    ][-1]


def test_response_classification(spark, data_dir, responses):
    expected = [
        (
            r["response_id"],
            r["endpoint"],
            r["format"],
            get_expected_status(r["items"]),
            r["reason"],
            count_items(r["items"]),
        )
        for r in responses
    ]
    assert_same_rows(
        collect_rows(sources.response_classification(spark, data_dir)), expected
    )


def test_full_refresh_of_both_lookup_tables(spark, data_dir, responses):
    catalogs, contributors = (
        get_latest_list_response(responses, endpoint) for endpoint in LIST_ENDPOINTS
    )
    assert_same_rows(
        collect_rows(plans.catalogs_full_refresh(spark, data_dir)),
        [(name,) for name in catalogs["items"]],
    )
    expected_contributors = [
        (name, format_millis(contributors["run_at"])) for name in contributors["items"]
    ]
    assert_same_rows(
        collect_rows(plans.contributors_full_refresh(spark, data_dir)),
        expected_contributors,
    )


def test_stream_lookup_refresh(spark, data_dir, responses):
    latest_responses = [
        get_latest_list_response(responses, endpoint) for endpoint in LIST_ENDPOINTS
    ]
    expected = [
        (r["endpoint"], n, name, r["response_id"])
        for r in latest_responses
        for n, name in enumerate(r["items"], 1)
    ]
    assert_same_rows(
        collect_rows(streaming.stream_lookup_refresh(spark, data_dir)), expected
    )


def test_lookup_change_log(spark, data_dir, responses):
    previous_names, expected = {}, []
    for response in responses:
        if response["endpoint"] in LIST_ENDPOINTS and response["items"]:
            group_key = (response["collector_id"], response["endpoint"])
            names = set(response["items"]) - {None}
            for name in names ^ previous_names.get(group_key, names):
                change_type = "added" if name in names else "removed"
                expected.append(
                    (
                        response["response_id"],
                        name,
                        *group_key,
                        response["run_at"],
                        change_type,
                    )
                )
            previous_names[group_key] = names
    assert_same_rows(
        collect_rows(monitoring.lookup_change_log(spark, data_dir)), expected
    )


def test_bronze_ingest_run(spark, data_dir, responses):
    format_partition_key = (
        "{partition_year}-{partition_month}-{partition_day}T{partition_hour}".format_map
    )
    partition_row_counts = {
        name: {"whole table": len(table(data_dir, f"stored_{name}"))}
        for name in LIST_ENDPOINTS
    }
    partition_row_counts["events"] = dict(
        Counter(map(format_partition_key, table(data_dir, "stored_events")))
    )
    expected = []
    for run_at, run_responses in groupby(responses, itemgetter("run_at")):
        items_by_endpoint = defaultdict(list)
        for response in run_responses:
            items_by_endpoint[response["endpoint"]].append(response["items"])
        latest_lookup_items = {
            name: (items_by_endpoint[name] or [None])[-1] for name in LIST_ENDPOINTS
        }
        batches = {
            name: items and ["whole table"] * len(items)
            for name, items in latest_lookup_items.items()
        }
        event_times = [
            (item.get("properties") or {}).get("time")
            for items in items_by_endpoint["query"]
            for item in items or ()
        ]
        is_complete = (
            items_by_endpoint["query"] and None not in items_by_endpoint["query"]
        )
        batches["events"] = (
            [format_millis(time)[:13] for time in event_times if type(time) is int]
            if is_complete
            else None
        )
        for name, batch in batches.items():
            partition_row_counts[name].update(Counter(batch))
            row_counts = len(batch or ()), sum(partition_row_counts[name].values())
            expected.append(
                (
                    run_at,
                    name,
                    get_expected_status(batch),
                    *row_counts,
                    all(batches.values()),
                )
            )
    assert_same_rows(collect_rows(plans.bronze_ingest_run(spark, data_dir)), expected)


def test_stream_replay_dedup(spark, data_dir, messages):
    emitted_rows = collect_rows(streaming.stream_replay_dedup(spark, data_dir))
    source_rows = {
        (
            m["id"],
            m["updated"],
            m["message_id"],
            m["time"],
            m["mag"] if m["mag"] == m["mag"] else None,
        )
        for m in messages
        if m["id"] is not None
    }
    assert set(emitted_rows) <= source_rows
    assert_same_rows(
        [row[:2] for row in emitted_rows], {row[:2] for row in source_rows}
    )


def test_approx_distinct_events(spark, data_dir, messages):
    ids_by_group = defaultdict(list)
    for m in messages:
        if m["id"] is not None and m["catalog_name"] is not None:
            for catalog in (m["catalog_name"], None):
                for day in (format_millis(m["published_at"])[:10], None):
                    ids_by_group[catalog, day].append(m["id"])
    estimates = collect_rows(monitoring.approx_distinct_events(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group_key, len(ids)) for group_key, ids in ids_by_group.items()],
    )
    for catalog, day, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(ids_by_group[catalog, day])), rel=0.05, abs=2
        )


def test_approx_lag_quantiles(spark, data_dir, messages):
    lags_by_catalog = defaultdict(list)
    for m in messages:
        if m["time"] is not None:
            lags_by_catalog[m["catalog_name"]].append(m["published_at"] - m["time"])
    quantiles = collect_rows(monitoring.approx_lag_quantiles(spark, data_dir))
    expected_groups = [
        (name, pct, len(lags_by_catalog[name]))
        for name in lags_by_catalog
        for pct in (50, 90, 95, 99)
    ]
    assert_same_rows([row[:3] for row in quantiles], expected_groups)
    for catalog, pct, n, lag in quantiles:
        sorted_lags = sorted(lags_by_catalog[catalog])
        rank_tolerance = 0.002 * n + 1
        min_rank = bisect_left(sorted_lags, lag) + 1
        max_rank = bisect_right(sorted_lags, lag)
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance <= n * pct / 100 <= max_rank + rank_tolerance
        )
