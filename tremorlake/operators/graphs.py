"""Graph algorithms on edge DataFrames. The iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tremorlake.scratch import IterationStore, materialize

_HUB_DEGREE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` in the undirected graph with edges `(a, b)`.

    Each component is labelled with one of its nodes. Nodes that have only self-loops are omitted.

    Each iteration contracts the graph by merging every node into the neighbour with the lowest hash
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). High-degree nodes (hubs) are
    handled by a plain aggregation, so their neighbours are never collected in a single task.
    """
    edge_store = IterationStore()
    edges, n_edges = edge_store.store_counted(_deduplicate_edges(edges))
    contractions, has_hubs = [], False
    while n_edges:
        observation = Observation()
        merge_targets = _find_merge_targets(edges, len(contractions), has_hubs).observe(
            observation, F.max("degree").alias("degree")
        )
        contractions.append(materialize(merge_targets.drop("degree")))
        has_hubs = observation.get["degree"] > _HUB_DEGREE
        for node_col in ("a", "b"):
            edges = (
                edges.join(contractions[-1].toDF(node_col, "merged"), node_col)
                .drop(node_col)
                .withColumnRenamed("merged", node_col)
            )
        edges, n_edges = edge_store.store_counted(_deduplicate_edges(edges))

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        labels = contraction.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Add each node's `root_id` and `generation` (depth) to the edges `(id, parent_id)` of a forest."""
    parents = edges.select(col("parent_id").alias("id")).distinct()
    # Only internal nodes lie on other nodes' paths, so resolve them first and join the leaves at the end.
    paths = _initialize_paths(edges.join(parents, "id", "left_semi"))
    changed, path_store = True, IterationStore()
    while changed:
        observation = Observation()
        paths = path_store.store(
            _extend_paths(paths, paths)
            .observe(observation, count_if("extended").alias("n"))
            .drop("extended")
        )
        changed = observation.get["n"] > 0
    return _extend_paths(_initialize_paths(edges), paths).drop("extended")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return edges.filter(col("a") != col("b")).select(*sorted_endpoints).distinct()


def _find_merge_targets(
    edges: DataFrame, seed: int, force_leaf_merge: bool
) -> DataFrame:
    """Return each node's merge target: the node with the lowest hash among itself and its neighbours.

    With `force_leaf_merge`, a leaf always picks its neighbour, so even leaves with a lower hash merge into a hub.
    """
    adjacency = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    node_rank, neighbour_rank = (
        expr(f"struct(xxhash64({seed}, {node_col}) AS rank, {node_col} AS id)")
        for node_col in adjacency.columns
    )
    nodes = adjacency.groupBy("node").agg(
        F.min(neighbour_rank).alias("offer"), count("*").alias("degree")
    )
    target = when((col("degree") == 1) & force_leaf_merge, col("offer")).otherwise(
        least("offer", node_rank)
    )
    return nodes.select("node", target["id"].alias("component"), "degree")


def _initialize_paths(edges: DataFrame) -> DataFrame:
    return edges.select(
        "id", "parent_id", col("parent_id").alias("root_id"), lit(1).alias("generation")
    )


def _extend_paths(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Extend each path with the ancestor path that starts at its current `root_id` (pointer jumping)."""
    ancestor_paths = ancestor_paths.selectExpr(
        "id AS root_id", "root_id AS next_root", "generation AS further"
    )
    return paths.join(ancestor_paths, "root_id", "left").select(
        "id",
        "parent_id",
        coalesce("next_root", "root_id").alias("root_id"),
        (col("generation") + coalesce("further", lit(0))).alias("generation"),
        col("next_root").isNotNull().alias("extended"),
    )
