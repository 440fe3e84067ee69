import math
import operator
import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import assert_true, col, collect_list

from tests.builders import NAN
from tests.comparing import assert_same_rows, collect_rows
from tremorlake.operators import neighbours, ordered
from tremorlake.operators.graphs import connected_components, find_roots
from tremorlake.operators.latest import latest_per_key
from tremorlake.operators.neighbours import NeighbourSearch
from tremorlake.operators.profile import drop_empty_columns, drop_empty_rows
from tremorlake.session import create_local_dataframe, session_settings

POINT_SCHEMA = "id string, time bigint, longitude double, latitude double, kind int"


def test_latest_per_key_ranks_null_lowest(spark):
    rows = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("b", None, 1), (None, 5, 5)]
    latest_df = latest_per_key(
        create_local_dataframe(spark, rows, "key string, version int, tie int"),
        ["key"],
        ["version", "tie"],
    )
    assert collect_rows(latest_df) == [(None, 5, 5), ("a", 1, 2), ("b", None, 1)]


def test_drop_empty_columns_preserves_geometry(spark):
    schema = "geometry string, tz bigint, rms double, place string, felt bigint"
    batch_df = create_local_dataframe(
        spark, [(None, None, NAN, "", 0), (None, None, None, None, None)], schema
    )
    assert drop_empty_columns(batch_df).columns == ["geometry", "place", "felt"]


def test_drop_empty_rows_is_idempotent(spark):
    batch_df = create_local_dataframe(
        spark,
        [(1, None, NAN), (2, "", None), (3, "a", 0.0)],
        "n int, id string, mag double",
    )
    non_empty_df = drop_empty_rows(batch_df, ["id", "mag"])
    assert collect_rows(non_empty_df, "n", "n_filled") == [(2, 1), (3, 2)]
    assert collect_rows(drop_empty_rows(non_empty_df, ["id", "mag"])) == collect_rows(
        non_empty_df
    )


@pytest.mark.parametrize(
    "small_group_rows", [100_000, 0], ids=["whole groups", "cut into ranges"]
)
def test_window_columns_match_python_reference(spark, monkeypatch, small_group_rows):
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", small_group_rows)
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdefg")
    rows = [
        (rng.choice(keys), step, rng.choice([None, *range(-50, 50)[::17]]))
        for step in range(400)
    ]
    expected = []
    for key, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), operator.itemgetter(0)
    ):
        _, steps, values = zip(*group, strict=True)
        for index, step in enumerate(steps):
            preceding = [value for value in values[:index] if value is not None]
            lag_and_lead = (None, *values)[index], (*values, None)[index + 1]
            expected.append(
                (
                    key,
                    step,
                    values[index],
                    index,
                    sum(preceding),
                    max(preceding, default=None),
                    *lag_and_lead,
                )
            )

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        result_df = ordered.with_window_columns(
            create_local_dataframe(spark, rows, "key string, step int, value int"),
            ["key"],
            ["step"],
            position=ordered.rows_before(),
            total=ordered.sum_before("value"),
            high=ordered.max_before("value"),
            before=ordered.lag_value("value"),
            after=ordered.lead_value("value"),
        )
        assert_same_rows(collect_rows(result_df), expected)


def test_group_sizing_does_not_evaluate_filtered_dataframe(spark):
    source_df = spark.range(10).selectExpr("id % 2 AS key", "id AS step")
    filtered_df = source_df.filter(assert_true(col("step") < 0, "computed").isNull())
    numbered_df = ordered.with_window_columns(
        filtered_df,
        ["key"],
        ["step"],
        drawn_from=source_df,
        position=ordered.rows_before(),
    )
    with pytest.raises(Exception, match="computed"):
        numbered_df.collect()


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain, star, cycle = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("c", 120), ("s", 300), ("r", 5))
    )
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
        ("x", "y"),
        ("y", "x"),
    ]
    labels_df = connected_components(
        create_local_dataframe(
            spark, [*edges, ("alone", "alone")], "a string, b string"
        )
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, (chain, cycle, star, ["x", "y"]))
    )


def test_connected_components_is_empty_without_edges(spark):
    assert (
        collect_rows(
            connected_components(
                create_local_dataframe(spark, [], "a string, b string")
            )
        )
        == []
    )


def test_find_roots_handles_deep_trees(spark):
    edges = [
        *((str(n), str(n - 1)) for n in range(1, 20)),
        ("twig", "7"),
        ("other", "root"),
    ]
    roots_df = find_roots(
        create_local_dataframe(spark, edges, "id string, parent_id string")
    )
    expected = [
        *((str(n), "0", n) for n in range(1, 20)),
        ("twig", "0", 8),
        ("other", "root", 1),
    ]
    assert_same_rows(collect_rows(roots_df, "id", "root_id", "generation"), expected)


def great_circle_km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, point[2:4]) for point in (a, b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * 6371 * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize(
    "search",
    [
        NeighbourSearch(30, -10_000, 10_000, "kind", operator.ne),
        NeighbourSearch(50, -100_000, -1, "kind", operator.lt),
    ],
    ids=["either side", "earlier and greater"],
)
def test_nearest_neighbours_match_a_search_of_all_pairs(spark, monkeypatch, search):
    monkeypatch.setattr(neighbours, "SMALL_SLOT", 4)
    rng = random.Random(2)
    swarm = [
        (rng.randrange(5_000), rng.gauss(360, 0.3) % 360 - 180, rng.gauss(11, 0.3))
        for _ in range(250)
    ]
    near_pole = [
        (rng.randrange(-90_000, 90_000), rng.uniform(-180, 180), rng.uniform(89.5, 90))
        for _ in range(80)
    ]
    colocated = [(500_000, 20.0, 20.0)] * 30 + [
        (510_000, 20.0, 20.0),
        (520_001, 20.0, 20.0),
    ]
    simultaneous = [
        (900_000, rng.gauss(-40, 0.2), rng.gauss(-5, 0.2)) for _ in range(60)
    ] + [(900_007, -40.0, -5.0)]
    extreme_times = [
        (bound - step * n, 0.0, 0.0)
        for bound, step in ((2**63 - 1, 1), (-(2**63), -1))
        for n in range(12)
    ]
    coordinates = [*swarm, *near_pole, *colocated, *simultaneous, *extreme_times]
    points = [
        (f"e{n}", *coordinate, rng.choice([0, 0, 0, 0, 0, 0, 1, 2]))
        for n, coordinate in enumerate(coordinates)
    ]

    expected = []
    for a in points:
        candidates = [
            (abs(b[1] - a[1]), b[0], b[1] - a[1], great_circle_km(a, b))
            for b in points
            if search.accepts(a[4], b[4])
            and search.earliest_ms <= b[1] - a[1] <= search.latest_ms
            and great_circle_km(a, b) <= search.radius_km
        ]
        if candidates:
            expected.append((a[0], *min(candidates)[1:]))
    events_df = create_local_dataframe(spark, points, POINT_SCHEMA)
    assert len(expected) > 200
    assert_same_rows(collect_rows(search.nearest(events_df, events_df)), expected)


def test_nearest_neighbours_avoid_cross_join_on_identical_timestamps(spark):
    # IDs increase from west to east over 550 km, so most matches are far from the start of the candidates in ID order.
    points_df = spark.range(50_000).selectExpr(
        "lpad(id, 5, '0') AS id", "id / 10000 AS longitude", "0D AS latitude"
    )
    candidates_df, queries_df = (
        points_df.selectExpr("*", f"{time}L AS time", f"{-time} AS kind")
        for time in (0, 1_000)
    )
    matches_df = NeighbourSearch(50, -10_000, -1, "kind", operator.lt).nearest(
        queries_df, candidates_df
    )
    max_id_offset = int(math.degrees(50 / 6371) * 10_000)
    assert collect_rows(matches_df, "id", "match_id") == [
        (f"{n:05}", f"{max(n - max_id_offset, 0):05}") for n in range(50_000)
    ]


@pytest.mark.parametrize(
    "search",
    [
        NeighbourSearch(30, -10_000, 10_000, "kind", operator.ne),
        NeighbourSearch(50, -100_000, -1, "kind", operator.lt),
    ],
    ids=["either side", "earlier and greater"],
)
def test_tree_search_in_every_dense_slot_matches_a_search_of_all_pairs(
    spark, monkeypatch, search
):
    monkeypatch.setattr(neighbours, "DIRECT_PAIRS", 0)
    test_nearest_neighbours_match_a_search_of_all_pairs(spark, monkeypatch, search)


def test_dense_swarm_is_matched_in_narrow_time_window_without_tree_search(
    spark, monkeypatch
):
    monkeypatch.setattr(
        NeighbourSearch,
        "_descend",
        lambda *_: pytest.fail("The swarm was put into a tree."),
    )
    swarm = [(f"{n:05}", n, 20.0, 20.0, n % 2) for n in range(10_000)]
    events_df = create_local_dataframe(
        spark,
        [*swarm, ("late", 19_000, 20.0, 20.0, 1), ("far", 5_000, 20.0, 20.5, 1)],
        POINT_SCHEMA,
    )
    matches_df = NeighbourSearch(30, -10_000, 10_000, "kind", operator.ne).nearest(
        events_df, events_df
    )
    expected = [
        *((f"{n:05}", f"{abs(n - 1):05}") for n in range(10_000)),
        ("late", "09998"),
    ]
    assert collect_rows(matches_df, "id", "match_id") == expected
