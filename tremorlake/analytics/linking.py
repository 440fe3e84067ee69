"""Link related events: cross-catalog duplicates, aliases and aftershocks."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from tremorlake.functions.times import HOUR_MS, SECOND_MS
from tremorlake.functions.values import split_comma_list
from tremorlake.operators.graphs import connected_components, find_roots
from tremorlake.operators.neighbours import NeighbourSearch
from tremorlake.scratch import materialize
from tremorlake.sources.feed import STRONG_MAGNITUDE, meets_min_magnitude


def find_cross_catalog_duplicates(
    events: DataFrame, radius_km: float = 30, within_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Match each geolocated event to the closest in time from another catalog, within `radius_km` and `within_ms`."""
    events = materialize(events)
    return NeighbourSearch(
        radius_km, -within_ms, within_ms, "catalog_name", operator.ne
    ).nearest(events, events)


def find_alias_groups(versions: DataFrame) -> DataFrame:
    """Group event ids into connected components using the aliases in `ids`.

    `group_id` is the smallest id in the component, excluding ids that appear only as aliases.
    """
    versions_with_id = versions.filter(col("id").isNotNull())
    edges = versions_with_id.select(
        col("id").alias("a"), explode(split_comma_list("ids")).alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    ids = versions_with_id.select("id").distinct()
    members = materialize(ids.join(components, "id", "left"))
    linked_members = members.filter(col("component").isNotNull())
    group_aggs = F.min("id").alias("group_id"), count("*").alias("group_size")
    groups = materialize(linked_members.groupBy("component").agg(*group_aggs))
    singletons = members.filter(col("component").isNull()).select(
        "id", col("id").alias("group_id"), lit(1)
    )
    return (
        linked_members.join(groups, "component")
        .select("id", "group_id", "group_size")
        .union(singletons)
    )


def build_aftershock_trees(
    events: DataFrame,
    radius_km: float = 50,
    within_ms: int = 72 * HOUR_MS,
    min_parent_mag: float = STRONG_MAGNITUDE,
) -> DataFrame:
    """Link each geolocated event to its parent and resolve the root of its aftershock sequence.

    The parent is the most recent earlier event within `radius_km` and `within_ms` whose magnitude is larger and
    at least `min_parent_mag`. An event without a parent is the root of its own sequence, in generation 0.
    """
    events = materialize(events)
    search = NeighbourSearch(radius_km, -within_ms, -1, "mag", operator.lt)
    parents = search.nearest(events, events.filter(meets_min_magnitude(min_parent_mag)))
    aftershocks = find_roots(
        materialize(parents.select("id", col("match_id").alias("parent_id")))
    )
    members = materialize(
        events.join(aftershocks, "id", "left").select(
            "id",
            "parent_id",
            coalesce("root_id", "id").alias("root_id"),
            coalesce("generation", lit(0)).alias("generation"),
        )
    )
    sizes = materialize(
        members.groupBy("root_id")
        .agg(count("*").alias("sequence_size"))
        .filter("sequence_size > 1")
    )
    return (
        members.join(sizes, "root_id", "left")
        .fillna({"sequence_size": 1})
        .select(*members.columns, "sequence_size")
    )
