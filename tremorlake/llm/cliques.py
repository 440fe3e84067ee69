"""Find the links within a large cluster of near duplicates without pairwise comparisons.

A cluster's *centroid* (the `centre` column) consists of the tokens found in most of the sets that share a frequent
min-hash. If two sets cover weights `a` and `b` of a centroid of weight `w`, their overlap is at least `a + b - w`. All
sets close enough to the centroid are therefore linked and form a *clique*, which takes one comparison per set to find.

Centroids are only an optimization. Whichever one is chosen, the sets outside its clique are compared in the usual way.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    element_at,
    explode,
    get,
    inline,
    shiftright,
    size,
    struct,
)

from tremorlake.llm.frames import Workspace


def find_cliques(
    sets: DataFrame, hot_key_threshold: int, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return clique members: `set_id`, `clique` (its smallest set id) and `n_links` (documents in its other sets).

    A min-hash is hot if more than `hot_key_threshold` sets share it. Clusters are only aggregated, never collected.
    """
    hot_keys = workspace.store(
        sets.groupBy("min_hash")
        .agg(count("*").alias("n_sets"))
        .filter(col("n_sets") > hot_key_threshold)
    )
    if hot_keys.isEmpty():
        return sets.limit(0).selectExpr(
            "set_id", "set_id AS clique", "copies AS n_links"
        )
    members = workspace.store(
        _find_sets_near_centroid(
            sets,
            workspace.store(_compute_centroids(sets, hot_keys)),
            threshold,
            workspace,
        )
    )
    totals = workspace.store(
        members.groupBy("centre").agg(
            F.min("set_id").alias("clique"), F.sum("copies").alias("total")
        )
    )
    return workspace.store(
        members.join(totals, "centre").selectExpr(
            "set_id", "clique", "total - copies AS n_links"
        )
    )


def _compute_centroids(sets: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return one row per `centre` and `token`, with the token's `weight` and the cluster size `n_sets`."""
    token_weights = inline(arrays_zip("tokens", "weights")).alias("token", "weight")
    cluster_tokens = sets.join(hot_keys, "min_hash").select(
        col("min_hash").alias("centre"), "n_sets", token_weights
    )
    return (
        cluster_tokens.groupBy(*cluster_tokens.columns)
        .count()
        .filter(2 * col("count") > col("n_sets"))
        .drop("count")
    )


def _find_sets_near_centroid(
    sets: DataFrame, centroids: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return `set_id`, `copies` and one `centre` for each set whose overlap bound with itself meets `threshold`."""
    centroid_weights = centroids.groupBy("centre").agg(F.sum("weight").alias("whole"))
    largest_cluster = F.max(struct("n_sets", "centre", "whole")).alias("home")
    centroid_lookup = workspace.store(
        centroids.join(centroid_weights, "centre")
        .groupBy("token")
        .agg(largest_cluster)
        .select("token", "home.*")
    )
    # Look up candidate centroids by several tokens per set. One is not enough, since it may come from an edit.
    tokens = col("tokens")
    probe_tokens = array(
        "min_hash", get(tokens, shiftright(size(tokens), 1)), element_at(tokens, -1)
    )
    candidates = (
        sets.select("set_id", explode(probe_tokens).alias("token"))
        .join(centroid_lookup, "token")
        .drop("token")
        .distinct()
    )
    group_keys = [*candidates.columns, "copies", "n_shingles"]
    candidate_tokens = sets.join(candidates, "set_id").select(
        *group_keys, explode(tokens).alias("token")
    )
    coverage = (
        candidate_tokens.join(centroids.drop("n_sets"), ["centre", "token"])
        .groupBy(*group_keys)
        .agg(F.sum("weight").alias("held"))
    )
    min_overlap = 2 * col("held") - col("whole")
    matches = coverage.filter(
        min_overlap * threshold.denominator
        >= (2 * col("n_shingles") - min_overlap) * threshold.numerator
    )
    return matches.groupBy("set_id", "copies").agg(
        F.max(struct("n_sets", "centre"))["centre"].alias("centre")
    )
