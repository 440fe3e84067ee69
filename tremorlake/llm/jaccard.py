"""An exact self-join of documents on the Jaccard similarity of their word shingles, using a token-group matrix.

1. Each document is reduced to the tokens that it shares with others (see `shingles`). Documents with the same size
   and tokens, such as exact duplicates and instances of one template, are equivalent and deduplicated into one *set*.
2. Sets are sorted by min-hash and split into groups of bounded size, so similar sets mostly share a group. Each
   group is stored with the union of its tokens, which is its column of the matrix.
3. Each set is a query. It can only match within a group if the group contains one of its rarest tokens (the prefix
   filter) and the group's token union covers enough of it. Only groups that pass both filters are verified.
4. Verifying a group yields the connectivity and link count of each set, never the individual pairs.

Close members of a large cluster are already known to be linked (see `cliques`), so their groups are never compared.

The index is from Li, Yu and Koudas, "LES3: Learning-based exact set similarity search", 2021.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.cliques import find_cliques
from tremorlake.llm.frames import Workspace, store
from tremorlake.llm.shingles import build_shared_token_sets
from tremorlake.llm.token_groups import (
    LINK_SCHEMA,
    GROUP_SCHEMA,
    build_groups,
    find_group_links,
)
from tremorlake.operators.graphs import connected_components
from tremorlake.session import shuffle_partitions

_PROFILE_COLUMNS = ["n_shingles", "n_shared", "min_hash", "token_hash"]


def jaccard_join(
    documents: DataFrame, width: int = 5, threshold: float = 0.75, group_size: int = 512
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component,
    or its own if unlinked) and `n_links` (the number of other rows linked to it, including duplicates).

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `width` words is one shingle.
    Null or blank text has no shingles and no links. Texts are never truncated, and the threshold is inclusive.
    Repeated rows count as duplicates of each other. Rows with a null `doc_id` are dropped, other columns are
    ignored, and empty input gives an empty result. Shingles are compared by 64-bit hashes.
    """
    if not 0 < threshold <= 1 or width < 1 or group_size < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and the width and group size must be positive."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with Workspace() as workspace:
        profiles = workspace.store(
            build_shared_token_sets(documents, width).withColumn(
                "token_hash", xxhash64("tokens")
            )
        )
        sets = workspace.store(
            _deduplicate_sets(
                profiles.where(
                    _meets_threshold(col("n_shared"), col("n_shingles"), min_similarity)
                )
            )
        )
        cliques = find_cliques(sets, group_size, min_similarity, workspace)
        groups = workspace.store(
            _group_sets(
                sets.join(cliques.drop("n_links"), "set_id", "left"),
                group_size,
                min_similarity,
            )
        )
        links = workspace.store(
            _open_groups(
                workspace.store(_find_candidate_queries(groups)),
                sets,
                groups,
                group_size,
                min_similarity,
            )
        )
        links = links.unionByName(cliques.withColumnRenamed("clique", "connected_to"))
        linked_sets = workspace.store(_label_components(sets, links, min_similarity))
        component_ids = workspace.store(
            linked_sets.groupBy("component").agg(
                F.min("first_doc_id").alias("component_id")
            )
        )
        result = profiles.join(
            linked_sets.join(component_ids, "component"), _PROFILE_COLUMNS, "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return store(result)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, with all its columns.

    Rows that share an id are deduplicated, keeping the lowest text hash. Rows with a null id are dropped.
    """
    canonical_ids = (
        jaccard_join(documents, width, threshold)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    canonical_docs = documents.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    return (
        canonical_docs.withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )


def _meets_threshold(
    overlap: Column, total: Column, min_similarity: Fraction
) -> Column:
    return (overlap > 0) & (
        overlap * min_similarity.denominator >= total * min_similarity.numerator
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    sets = profiles.groupBy(*_PROFILE_COLUMNS, "tokens", "weights").agg(
        F.min("doc_id").alias("first_doc_id"), count("*").alias("copies")
    )
    # Sort so that a retried task assigns the same ids.
    return sets.sortWithinPartitions(*_PROFILE_COLUMNS).withColumn(
        "set_id", monotonically_increasing_id()
    )


def _group_sets(
    sets: DataFrame, group_size: int, min_similarity: Fraction
) -> DataFrame:
    # `set_id` is the last sort key, so a large cluster of near duplicates can span as many partitions as needed.
    sort_keys = ["clique", "min_hash", "n_shingles", "set_id"]
    sorted_sets = sets.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_sets.mapInArrow(
        lambda batches: build_groups(batches, group_size, min_similarity),
        from_arrow_schema(GROUP_SCHEMA),
    )


def _find_candidate_queries(groups: DataFrame) -> DataFrame:
    """Return lists of the `queries` that share a prefix token with each `group_id`. Each group pair appears once."""
    postings = inline(arrays_zip("leading_tokens", "leading_sets")).alias(
        "token", "queries"
    )
    matrix = groups.select("group_id", "clique", postings)
    queries = matrix.toDF("home", "home_clique", "token", "queries")
    targets = matrix.drop("queries")
    non_clique_pairs = queries.where("home_clique IS NULL").join(targets, "token")
    non_clique_pairs = non_clique_pairs.where(
        "clique IS NOT NULL OR home < group_id OR home = group_id AND size(queries) > 1"
    )
    # Join to other cliques first, so that pairs of groups within the same clique are never generated.
    clique_tokens = (
        targets.where("clique IS NOT NULL").select("token", "clique").distinct()
    )
    cross_clique_pairs = (
        queries.join(clique_tokens, "token")
        .where("home_clique < clique")
        .join(targets, ["token", "clique"])
    )
    candidates = non_clique_pairs.unionByName(cross_clique_pairs)
    return candidates.groupBy("home", "group_id").agg(
        array_distinct(flatten(collect_list("queries"))).alias("queries")
    )


def _open_groups(
    candidates: DataFrame,
    sets: DataFrame,
    groups: DataFrame,
    group_size: int,
    min_similarity: Fraction,
) -> DataFrame:
    """Verify candidate queries against each group, salting hot groups by `share` to bound each UDF call's input."""
    salt_counts = candidates.groupBy("group_id").agg(
        ceil(F.sum(size("queries")) / (2 * group_size)).alias("n_shares")
    )
    queries = (
        candidates.join(salt_counts, "group_id")
        .select("group_id", "n_shares", explode("queries").alias("set_id"))
        .join(sets.select("set_id", "n_shingles", "copies", "tokens"), "set_id")
        .withColumn("share", pmod(xxhash64("set_id"), col("n_shares")))
    )
    targets = groups.drop("leading_tokens", "leading_sets").join(
        salt_counts, "group_id"
    )
    targets = targets.withColumn(
        "share", explode(sequence(lit(0), col("n_shares") - 1))
    )
    # These partitions are small but compute-heavy, so AQE must not coalesce them by size.
    n_partitions = shuffle_partitions(sets.sparkSession)
    queries, targets = (
        df.withColumnRenamed("group_id", key)
        .repartition(n_partitions, key, "share")
        .groupBy(key, "share")
        for df, key in (
            (queries.drop("n_shares"), "wanted_group"),
            (targets.drop("n_shares"), "opened_group"),
        )
    )
    return queries.cogroup(targets).applyInArrow(
        lambda query_table, group_table: find_group_links(
            query_table, group_table, min_similarity
        ),
        from_arrow_schema(LINK_SCHEMA),
    )


def _label_components(
    sets: DataFrame, links: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the sets whose documents have links, with a `component` label and the per-document `n_links`."""
    components = connected_components(
        links.selectExpr("set_id AS a", "connected_to AS b")
    )
    external_link_counts = links.groupBy("set_id").agg(
        F.sum("n_links").alias("outward")
    )
    # Two documents in the same set overlap in exactly their `n_shared` shingles.
    has_internal_links = _meets_threshold(
        col("n_shared"), 2 * col("n_shingles") - col("n_shared"), min_similarity
    )
    n_links = coalesce("outward", lit(0)) + when(
        has_internal_links, col("copies") - 1
    ).otherwise(0)
    component = coalesce("component", "set_id")
    return (
        sets.join(external_link_counts, "set_id", "left")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            *_PROFILE_COLUMNS,
            "first_doc_id",
            component.alias("component"),
            n_links.alias("n_links")
        )
        .where("n_links > 0")
    )
