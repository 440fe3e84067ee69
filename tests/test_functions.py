import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, parse_json

from tests.builders import NAN
from tests.comparing import collect_rows, collect_values
from tremorlake.functions import times
from tremorlake.functions.geo import distance_km
from tremorlake.functions.geometry_text import with_parsed_geometry
from tremorlake.functions.json_features import split_features
from tremorlake.functions.json_values import (
    as_integer,
    as_type,
    json_kind,
    with_json_object,
)
from tremorlake.functions.values import is_newer, replace_nan_with_null
from tremorlake.functions.xml_lists import extract_xml_entries
from tremorlake.session import as_schema, create_local_dataframe


def create_indexed_df(spark, values, data_type):
    return create_local_dataframe(spark, enumerate(values), f"n int, value {data_type}")


def collect_results(df, *columns):
    return [
        row[1] if len(row) == 2 else row[1:]
        for row in df.select("n", *columns).orderBy("n").collect()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.integers(times.instant("0001-01-01"), times.instant("9999-12-31")),
        max_size=50,
    )
)
def test_calendar_fields_match_python_regardless_of_session_timezone(spark, instants):
    instants += [
        -1,
        0,
        times.instant("2023-12-31T23:59:59.999"),
        times.instant("2024-03-10T02:30:00"),
    ]
    timestamps = [times.format_millis(millis) for millis in instants]
    columns = [
        times.format_timestamp_column("value"),
        times.format_date_column("value"),
        *times.derive_hour_partitions("value").values(),
    ]
    assert collect_results(create_indexed_df(spark, instants, "bigint"), *columns) == [
        (text, text[:10], text[:4], text[5:7], text[8:10], text[11:13])
        for text in timestamps
    ]


def test_time_functions_handle_int64_extremes(spark):
    extremes_df = create_indexed_df(
        spark, [2**63 - 1, -(2**63), 1_704_067_200 * 10**9], "bigint"
    )
    timestamps = ["292278994-08-17T07:12:55", "-292275055-05-16T16:47:04"]
    assert (
        collect_results(extremes_df, times.format_timestamp_column("value"))[:2]
        == timestamps
    )
    assert all(
        None not in partition
        for partition in collect_results(
            extremes_df, *times.derive_hour_partitions("value").values()
        )
    )
    floored_and_shifted = collect_results(
        extremes_df.limit(2),
        times.floor_to("value", 1000),
        times.shift_millis("value", 5),
    )
    assert floored_and_shifted == [(2**63 - 808, 2**63 - 1), (-(2**63), 5 - 2**63)]


def test_parse_utc_millis_accepts_only_strict_utc_timestamps(spark):
    invalid_values = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00Z\n",
        "",
        None,
    ]
    df = create_indexed_df(spark, ["1969-12-31T23:59:59Z", *invalid_values], "string")
    assert collect_results(df, times.parse_utc_millis(col("value"))) == [
        -1000,
        *[None] * len(invalid_values),
    ]


def test_null_time_yields_null_timestamp_and_partition_values(spark):
    columns = [
        times.format_timestamp_column("value"),
        *times.derive_hour_partitions("value").values(),
    ]
    assert collect_results(create_indexed_df(spark, [None], "bigint"), *columns) == [
        (None,) * 5
    ]


def test_floor_to_rounds_down_before_and_after_epoch(spark):
    floored = collect_results(
        create_indexed_df(spark, [-1, 3_599_999, 3_600_000], "bigint"),
        times.floor_to("value", times.HOUR_MS),
    )
    assert floored == [-3_600_000, 0, 3_600_000]


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    timestamps = ["1969-12-31T23:59:59.999500", "2024-03-10T02:30:00.123999"]
    df = create_indexed_df(
        spark, map(datetime.fromisoformat, timestamps), "timestamp_ntz"
    )
    assert collect_results(df, times.epoch_millis(df, "value")) == [
        -1,
        times.instant("2024-03-10T02:30:00.123"),
    ]


def test_replace_nan_with_null_handles_special_characters_in_column_names(spark):
    df = create_local_dataframe(
        spark, [(NAN, 1.5, "NaN")], "`a.b` double, `c``d` float, text string"
    )
    assert collect_rows(replace_nan_with_null(df)) == [(None, 1.5, "NaN")]
    assert replace_nan_with_null(df).dtypes == df.dtypes


def test_is_newer_treats_null_as_lowest_version(spark):
    versions = [(1, 2, 1), (2, 1, 1), (3, 1, None), (4, None, 1), (5, None, None)]
    pairs_df = create_local_dataframe(spark, versions, "n int, a int, b int")
    assert collect_results(pairs_df, is_newer("a", "b")) == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_well_formed_json_requires_exactly_one_complete_value(spark):
    # The malformed strings are synthetic test data.
    expected = {
        ' {"a": 1}\n': (True, 1),
        '{"a": 1, "a": 2}': (True, 2),
        "[]": (True, None),
        "null": (True, None),
        '{"a": 1} trailing': (False, None),
        '{"a": 1}{"a": 2}': (False, None),
        '{"a": 1},{"a": 2}': (False, None),
        '{"a": 1}]': (False, None),
        '{"a": 1},"end of document"]': (False, None),
        '{"a": 1,}': (False, None),
        '{"a" 1}': (False, None),
        "{1: 1}": (False, None),
        '{"features": [1,]}': (False, None),
        '{"features": [1 2]}': (False, None),
        '{"a": 1': (False, None),
        "{'a': 1}": (False, None),
        '{"a": NaN}': (False, None),
        "": (False, None),
        None: (False, None),
    }
    parsed_df = with_json_object(
        create_indexed_df(spark, expected, "string"), col("value"), "struct<a: int>"
    )
    assert collect_results(parsed_df, "well_formed", "document.a") == list(
        expected.values()
    )
    assert collect_results(parsed_df, split_features(col("value")).isNotNull()) == [
        valid for valid, _ in expected.values()
    ]


def test_split_features_preserves_raw_text_and_uses_last_duplicate_key(spark):
    expected = {
        '{"a": {"features": [0]}, "feat\\u0075res" : [ 1.0 , "],", {"b": [ ]} ]}': (
            ["1.0", '"],"', '{"b": [ ]}'],
            [],
        ),
        '{"features": [1], "features": [2, {"a": 1, "a": 2.0}]}': (
            ["2", '{"a": 1, "a": 2.0}'],
            [None, '{"a":2.0}'],
        ),
        '{"features": [1], "features": null}': ([], []),
        '[{"features": [1]}]': (None, []),
    }
    assert collect_results(
        create_indexed_df(spark, expected, "string"), split_features(col("value"))
    ) == list(expected.values())


def test_variant_conversions_respect_json_types(spark):
    expected = {
        "14": ("integer", 14, 14, 14.0, None),
        "14.0": ("fraction", None, 14, 14.0, None),
        "1e3": ("fraction", None, 1000, 1000.0, None),
        "3.5": ("fraction", None, None, 3.5, None),
        "9223372036854775807": ("integer", 2**63 - 1, 2**63 - 1, 2.0**63, None),
        "9223372036854775808": ("integer", None, None, 2.0**63, None),
        "9.223372036854775808e18": ("fraction", None, None, 2.0**63, None),
        '"12"': ("string", None, None, None, "12"),
        "true": ("boolean", None, None, None, None),
        "[1.0]": ("array", None, None, None, None),
        '{"a": 1}': ("object", None, None, None, None),
        "null": ("null", None, None, None, None),
        None: (None, None, None, None, None),
    }
    variants_df = create_indexed_df(spark, expected, "string").withColumn(
        "value", parse_json("value")
    )
    cast_exprs = [
        as_type("value", field.dataType)
        for field in as_schema("a bigint, b double, c string")
    ]
    assert collect_results(
        variants_df, *map(expr, [json_kind("value"), as_integer("value"), *cast_exprs])
    ) == list(expected.values())


def test_extracts_xml_entries_verbatim_at_any_depth(spark):
    expected = {
        "<L><C>aa</C><C/><C> bb </C><C>aa</C><C>c&amp;d</C><C>007</C></L>": [
            "aa",
            None,
            " bb ",
            "aa",
            "c&d",
            "007",
        ],
        "<L><G><C>deep</C></G><C>x<b>y</b>z</C><C><![CDATA[a<b]]></C><!-- <C>no</C> --></L>": [
            "deep",
            "x",
            "a<b",
        ],
        '<?xml version="1.0" encoding="ISO-8859-1"?><L><C>é</C></L>': ["é"],
        '<L xmlns="urn:lists"><C>aa</C></L>': [],
        "<C>root</C>": [],
        "<L><C>": None,
        "": None,
        None: None,
    }
    entries = extract_xml_entries(col("value"), lit("C"))
    assert collect_results(
        create_indexed_df(spark, expected, "string"), entries
    ) == list(expected.values())


def test_parses_geometry_from_python_repr_and_json(spark):
    # The malformed strings are synthetic test data.
    expected = {
        "{'type': 'Point', 'coordinates': [-70.5, 33, 1e-05]}": (
            "ok",
            -70.5,
            33.0,
            1e-5,
        ),
        '{"type": "Point", "coordinates": [1.5, null]}': ("ok", 1.5, None, None),
        "{'type': 'Point', 'coordinates': [None, '2', True]}": ("ok", None, None, None),
        "{'type': 'LineString', 'coordinates': [[1, 2], [3, 4]]}": (
            "ok",
            None,
            None,
            None,
        ),
        "None": ("missing", None, None, None),
        "{'type': 'Point', 'coordinates': [1.5, 2": ("broken", None, None, None),
        "{'type': 'Poi": ("broken", None, None, None),
        "[1, 2]": ("broken", None, None, None),
        "null": ("broken", None, None, None),
        "": ("broken", None, None, None),
    }
    parsed_df = with_parsed_geometry(
        create_indexed_df(spark, expected, "string").withColumnRenamed(
            "value", "geometry"
        )
    )
    assert collect_results(
        parsed_df, "geometry_state", "longitude", "latitude", "depth_km"
    ) == list(expected.values())


def test_geometry_parsing_preserves_keywords_and_quotes_in_strings(spark):
    objects = [
        {"name": "None of True", "note": None, "closed": False},
        {"name": "O'Higgins", "quote": 'a "b"', "both": "'\""},
        {"path": "a\\'b\\", "control": "\x01\n", "place": "Ñuñoa"},
    ]
    serialized = [
        serialize(item) for serialize in (repr, json.dumps) for item in objects
    ]
    parsed_df = with_parsed_geometry(
        create_indexed_df(spark, serialized, "string").withColumnRenamed(
            "value", "geometry"
        )
    )
    assert [
        json.loads(text) for text in collect_results(parsed_df, "geometry_json")
    ] == objects * 2


def test_distance_is_correct_across_antimeridian_and_pole(spark):
    coordinates = [(179.5, 0.0, -179.5, 0.0), (0.0, 89.5, 180.0, 89.5)]
    pairs_df = create_local_dataframe(
        spark, coordinates, "a double, b double, c double, d double"
    )
    distances = collect_values(
        pairs_df.select(distance_km("a", "b", "c", "d").alias("km")), "km"
    )
    assert distances == pytest.approx([111.195, 111.195], abs=0.001)
