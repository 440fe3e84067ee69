import io
import json
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from tests.builders import (
    NAN,
    FakeTransport,
    at,
    make_events_response,
    feature,
    create_feed_df,
    make_list_response,
    make_feed_message,
    responses_of,
    versions_of,
)
from tests.comparing import collect_rows, collect_values
from tremorlake.session import as_schema, create_local_dataframe, session_settings
from tremorlake.sources import transport
from tremorlake.sources.extract import extract_events
from tremorlake.sources.features import (
    RESCUED_DATA_COLUMN,
    column_names,
    unnest_features,
)
from tremorlake.sources.feed import (
    FeedSource,
    current_events,
    get_latest_events,
    meets_min_magnitude,
)
from tremorlake.sources.payload_files import read_payload_files, write_payload_files
from tremorlake.sources.properties import check_types
from tremorlake.sources.request import TimeWindow, request_target
from tremorlake.sources.responses import (
    decode_event_responses,
    decode_responses,
    is_truncated,
)
from tremorlake.sources.service import Service
from tremorlake.sources.transport import HttpTransport, send_request


def test_responses_are_classified_by_first_failed_check(spark):
    events_response = make_events_response(feature("a", time=1))
    catalogs_response = make_list_response("catalogs", "aa", "bb")
    # The malformed bodies are synthetic test data.
    cases = [
        (
            events_response | {"content_type": "application/json; charset=utf-8"},
            ("json", "ok", None, 1),
        ),
        (
            events_response | {"body": '{"features": {"not": "an array"}}'},
            ("json", "empty", None, 0),
        ),
        (
            events_response | {"http_status": None},
            (None, "failed", "no_response", None),
        ),
        (events_response | {"http_status": 400}, (None, "failed", "http_error", None)),
        (
            events_response | {"content_type": "application/geo+json"},
            (None, "failed", "unknown_format", None),
        ),
        (
            events_response | {"content_type": "Application/JSON"},
            (None, "failed", "unknown_format", None),
        ),
        (events_response | {"body": None}, ("json", "failed", "parse_error", None)),
        (events_response | {"body": "[]"}, ("json", "failed", "wrong_format", None)),
        (
            events_response | {"body": '{"features":[1]},"end of document"'},
            ("json", "failed", "parse_error", None),
        ),
        (
            catalogs_response | {"endpoint": "query", "body": "<a><b>"},
            ("xml", "failed", "parse_error", None),
        ),
        (
            catalogs_response | {"endpoint": "query"},
            ("xml", "failed", "wrong_format", None),
        ),
        (catalogs_response, ("xml", "ok", None, 2)),
        (
            catalogs_response
            | {"content_type": None, "body": "\n" + catalogs_response["body"]},
            ("xml", "ok", None, 2),
        ),
        (catalogs_response | {"endpoint": "contributors"}, ("xml", "empty", None, 0)),
        (
            catalogs_response | {"body": "<a><b>"},
            ("xml", "failed", "parse_error", None),
        ),
        (
            catalogs_response | {"content_type": "application/json"},
            ("json", "failed", "parse_error", None),
        ),
        (
            events_response | {"endpoint": "catalogs"},
            ("json", "failed", "wrong_format", None),
        ),
    ]
    decoded_df = decode_responses(
        responses_of(spark, *[response for response, _ in cases])
    )
    actual_rows = collect_rows(
        decoded_df, "response_id", "body_format", "status", "reason", "n_items"
    )
    assert [row[1:] for row in actual_rows] == [expected for _, expected in cases]


def test_extraction_accounts_for_every_feature_and_response(spark):
    point = {"type": "Point", "coordinates": [1.5, 2, 0.0001]}
    features = [
        feature("a", time=-1, mag=4, extracted_at="x", partition_hour="x")
        | {"geometry": point},
        {
            "id": "b",
            "geometry": point,
            "properties": {
                "time": at("05:00"),
                "id": None,
                "geometry": None,
                "mag": "n/a",
            },
        },
        {"id": "c", "properties": {"time": at("05:00"), "id": "own", "tz": None}},
        {"id": "no properties", "properties": None},
        feature("text time", time="2024-01-01"),
        feature("fraction time", time=1.0),
        feature("beyond 64 bits", time=2**63),
        None,
        7,
    ]
    responses_df = responses_of(
        spark,
        make_events_response(*features),
        make_events_response(http_status=503),
        make_events_response(),
    )
    with extract_events(responses_df) as extraction:
        events_df = extraction.events()
        columns = (
            "feature_index",
            "id",
            "mag",
            "partition_year",
            "partition_hour",
            "extracted_at",
            RESCUED_DATA_COLUMN,
        )
        assert collect_rows(events_df, *columns) == [
            (0, "a", 4.0, "1969", "23", "2024-01-01T12:00:00", None),
            (1, None, None, "2024", "05", "2024-01-01T12:00:00", '{"mag":"n/a"}'),
            (2, "own", None, "2024", "05", "2024-01-01T12:00:00", None),
        ]
        assert [
            text and json.loads(text) for text in collect_values(events_df, "geometry")
        ] == [None, None, point]
        assert "tz" not in events_df.columns
        assert [
            json.loads(text)
            for _, text in collect_rows(
                extraction.rejects(), "feature_index", "feature"
            )
        ] == features[3:]
        assert collect_rows(extraction.failures(), "response_id", "reason") == [
            (2, "http_error")
        ]
        assert (
            extraction.row_count,
            extraction.last_value,
            extraction.n_rejects,
            extraction.n_failures,
        ) == (3, at("05:00"), 6, 1)


def test_schema_inference_maps_every_key_to_a_column_without_data_loss(spark):
    edge_case_properties = {
        "a.b": 1,
        "c`d e": 2,
        "Mag": 3,
        "": 4,
        "response_id": 5,
        "${env:HOME}": 6,
        "_value_2": 7,
        "it's": 8,
    }
    response = make_events_response(
        feature(
            "a",
            time=1,
            mag=2.5,
            count=4,
            serial=2**60 + 1,
            flag=True,
            mixed=1,
            tags=["x"],
            **edge_case_properties,
        ),
        feature("b", time=2, mixed="one", tags={"k": None}),
    )
    with extract_events(responses_of(spark, response)) as extraction:
        first, second = extraction.events().orderBy("id").collect()
    assert (first["count"], first["serial"], first["flag"], first["mag"]) == (
        4.0,
        2**60 + 1,
        True,
        2.5,
    )
    assert (first["mixed"], second["mixed"], first["tags"], second["tags"]) == (
        "1",
        "one",
        '["x"]',
        '{"k":null}',
    )
    column_mapping = column_names(
        ["mag", *edge_case_properties], reserved=["response_id"]
    )
    assert {
        key: first[column_mapping[key]] for key in edge_case_properties
    } == edge_case_properties
    assert first[RESCUED_DATA_COLUMN] is None


def test_column_mapping_is_stable_when_case_colliding_key_is_absent():
    column_mapping = column_names(["mag", "Mag"], reserved=[])
    assert column_mapping["mag"] == "mag" != column_mapping["Mag"].lower()
    assert column_names(["Mag"], reserved=[], stored=list(column_mapping.values())) == {
        "Mag": column_mapping["Mag"]
    }


def test_keys_exceeding_column_limit_are_rescued_as_json(spark):
    extra_properties = {f"key{number}": number for number in range(10_001)}
    response = make_events_response(
        feature("wide", time=1, common=1, **extra_properties),
        feature("plain", time=2, common=2),
    )
    with extract_events(responses_of(spark, response)) as extraction:
        plain_row, wide_row = collect_rows(
            extraction.events(), "id", "common", RESCUED_DATA_COLUMN
        )
    assert (
        plain_row == ("plain", 2.0, None)
        and wide_row[1] == 1.0
        and json.loads(wide_row[2]) == extra_properties
    )


def test_decodes_body_exceeding_variant_size_limit(spark):
    feature_expr = (
        """concat('{"properties":{"time":1,"remark":"', repeat('x', 100000), '"}},')"""
    )
    body_expr = f"""concat('{{"features":[', repeat({feature_expr}, int(1500 + id)), 'null]}}') AS body"""
    metadata_exprs = (
        "'query' AS endpoint",
        "200 AS http_status",
        "'application/json' AS content_type",
    )
    features_df = unnest_features(
        decode_event_responses(spark.range(1).selectExpr(*metadata_exprs, body_expr)),
        [],
    )
    assert features_df.selectExpr("count(feature)").first()[0] == 1_501


def test_quarantine_preserves_raw_json_and_duplicate_keys_use_last_value(spark):
    digits = "1234567" * 6 + "8"
    lossy_json = (
        '{ "properties": {"time": 1, "nst": 14.0, "tz": 1e400, "felt": '
        + digits
        + '}, "id": "\\u00e9"}'
    )
    invalid_time_json = '{"properties":{"time":1704067200000.0}}'
    duplicate_key_json = '{"properties":{"time":1.0,"time":7,"mag":2.50}}'
    responses_df = responses_of(
        spark,
        make_events_response()
        | {
            "body": f'{{"features": [{lossy_json} ,{invalid_time_json},{duplicate_key_json}]}}'
        },
    )
    features_df = unnest_features(decode_event_responses(responses_df), [])
    validated_df = check_types(
        features_df, as_schema("time bigint, nst bigint, tz bigint, felt bigint"), []
    )
    assert collect_values(validated_df, "feature") == [None, None, lossy_json]
    config_key = "spark.sql.variant.allowDuplicateKeys"
    with session_settings(spark, {config_key: "false"}), extract_events(
        responses_df
    ) as extraction:
        assert collect_values(extraction.rejects(), "feature") == [invalid_time_json]
        assert collect_rows(extraction.events(), "time", "mag") == [(1, None), (7, 2.5)]
        assert spark.conf.get(config_key) == "false"


def test_current_events_never_fall_back_to_older_versions(spark):
    versions_df = versions_of(
        spark,
        make_feed_message(1, "weakened", updated=1, mag=5.0),
        make_feed_message(2, "weakened", updated=2, mag=1.0),
        make_feed_message(3, "tied", updated=1, mag=3.0),
        make_feed_message(4, "tied", updated=1, mag=4.0),
        make_feed_message(5, "tied", mag=9.0),
        make_feed_message(6, "unmeasured", mag=NAN),
        make_feed_message(7, None, mag=3.0),
        make_feed_message(8, "blank"),
    )
    assert collect_rows(
        current_events(versions_df, ["mag"], meets_min_magnitude())
    ) == [("tied", 4.0)]


@pytest.mark.parametrize(
    "max_broadcast_ids", [100, 0], ids=["small window", "large window"]
)
def test_feed_source_reads_as_of_run_time_with_inclusive_bounds(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr("tremorlake.sources.feed.MAX_BROADCAST_IDS", max_broadcast_ids)
    feed_df = create_feed_df(
        spark,
        make_feed_message(1, "first", time=10, mag=2.5),
        make_feed_message(2, "last", time=20, mag=3.0),
        make_feed_message(3, "later", time=21, mag=3.0),
        make_feed_message(4, "moved", time=15, mag=3.0, updated=1),
        make_feed_message(5, "moved", time=None, mag=3.0, updated=2),
        make_feed_message(6, "first", published_at=101, time=10, mag=1.0, updated=9),
    )
    assert collect_values(
        FeedSource(feed_df)(TimeWindow(10, 20), run_at=100), "id"
    ) == ["first", "last"]


def test_latest_events_report_match_count_before_limit(spark):
    events_df = create_local_dataframe(
        spark, [("b", 5), ("a", 5), ("c", 9), ("d", 1)], "id string, time bigint"
    )
    assert collect_rows(
        get_latest_events(events_df, 3), "row_no", "id", "n_matching"
    ) == [(1, "c", 4), (2, "a", 4), (3, "b", 4)]


@pytest.mark.parametrize("limit", [1, 10, 100, 1000])
def test_time_prefilter_preserves_top_n_events(spark, limit):
    events_df = spark.range(20_000, numPartitions=8).selectExpr(
        "string(id) AS id", "id div 7 AS time"
    )
    expected = sorted(((-(n // 7), str(n)) for n in range(20_000)))[:limit]
    assert collect_rows(get_latest_events(events_df, limit), "row_no", "id") == [
        (n, event_id) for n, (_, event_id) in enumerate(expected, 1)
    ]


def test_request_targets_floor_to_seconds_and_omit_null_bounds(spark):
    requests_df = responses_of(
        spark,
        {"endpoint": "query", "window_end": -1},
        {"endpoint": "catalogs", "row_limit": 5},
    )
    assert collect_values(
        requests_df.select(request_target().alias("target")), "target"
    ) == [
        "catalogs",
        "query?format=geojson&endtime=1969-12-31T23:59:59&minmagnitude=2.5&orderby=time&limit=20000",
    ]


def headers(content_type):
    message = Message()
    message["Content-Type"] = content_type
    return message


def test_http_transport_decodes_response_body(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return addinfourl(
            io.BytesIO("<é/>".encode("latin-1")),
            headers("text/xml; charset=latin-1"),
            url,
            200,
        )

    monkeypatch.setattr(transport, "urlopen", fake_urlopen)
    row = send_request(
        HttpTransport("https://quakes.example/api/"), {"request": "catalogs"}, 30
    )
    assert calls == [("https://quakes.example/api/catalogs", 30)]
    assert (row["http_status"], row["body"], row["error"]) == (200, "<é/>", None)


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            HTTPError("u", 503, "busy", headers("text/plain"), io.BytesIO(b"later")),
            (503, "later", None),
        ),
        (URLError(ConnectionRefusedError()), (None, None, "connection refused")),
        (URLError(TimeoutError()), (None, None, "timeout")),
        (TimeoutError(), (None, None, "timeout")),
        (ValueError("odd"), (None, None, "ValueError: odd")),
    ],
)
def test_failed_request_is_returned_as_row(monkeypatch, failure, expected):
    def failing_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(transport, "urlopen", failing_urlopen)
    row = send_request(
        HttpTransport("https://quakes.example"), {"request": "query"}, 30
    )
    assert (row["http_status"], row["body"], row["error"]) == expected


def test_slices_are_bisected_until_no_response_is_truncated(spark):
    features = tuple(
        feature(str(n), time=at("01:00") + n * 600_000 + 1, mag=3.0) for n in range(6)
    )
    service = Service(
        FakeTransport(features), row_limit=4, slice_hours=2, max_parallel=2
    )
    with service.fetch_window(
        spark, TimeWindow(at("00:00"), at("03:59:59.500")), run_at=0
    ) as responses_df:
        decoded_df = decode_event_responses(responses_df)
        assert collect_rows(decoded_df, "window_start", "window_end", "n_items") == [
            (at("00:00"), at("01:00"), 0),
            (at("01:00"), at("01:30"), 3),
            (at("01:30"), at("02:00"), 3),
            (at("02:00"), at("04:00"), 0),
        ]
        assert decoded_df.filter(is_truncated()).isEmpty()


def test_payload_files_round_trip(spark, tmp_path):
    # The truncated document is synthetic test data.
    bodies = {
        "1.json": '{\n "features": [{"id": "é"}, {}]\n}',
        "2.json": '{"features": [',
        "3.json": "[]",
    }
    payload_dir = str(tmp_path / "with space")
    assert (
        write_payload_files(
            create_local_dataframe(
                spark, bodies.items(), "file_name string, body string"
            ),
            payload_dir,
        )
        == 3
    )
    assert {
        path.name: path.read_text("utf-8") for path in Path(payload_dir).iterdir()
    } == bodies
    file_name_expr = "substring_index(source_file, '/', -1)"
    documents_df = read_payload_files(spark, payload_dir).selectExpr(
        file_name_expr, "reason", "array_size(features)"
    )
    assert collect_rows(documents_df) == [
        ("1.json", None, 2),
        ("2.json", "parse_error", None),
        ("3.json", "wrong_format", None),
    ]
