"""Change detection and referential integrity checks for the catalog and contributor lookups."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    bool_or,
    col,
    count_if,
    create_map,
    explode,
    lit,
    transform,
    translate,
    trim,
    when,
)

from tremorlake.functions.values import split_comma_list
from tremorlake.operators.ordered import lag_value, with_window_columns
from tremorlake.outcomes import OK
from tremorlake.scratch import materialize
from tremorlake.session import use_small_arrow_batches
from tremorlake.sources.responses import decode_list_responses


def detect_lookup_changes(responses: DataFrame) -> DataFrame:
    """Return the names `added` or `removed` between consecutive valid snapshots, per collector and endpoint."""
    partition_cols = ["collector_id", "endpoint"]
    order_cols = ["run_at", "response_id"]
    valid_responses = decode_list_responses(responses).filter(col("status") == OK)
    with use_small_arrow_batches(responses.sparkSession):
        snapshots = materialize(
            valid_responses.select(
                *partition_cols, *order_cols, array_compact("entries").alias("names")
            )
        )
    with_previous = with_window_columns(
        snapshots, partition_cols, order_cols, before=lag_value("names")
    )
    changes = create_map(
        lit("added"),
        array_except("names", "before"),
        lit("removed"),
        array_except("before", "names"),
    )
    return with_previous.select(
        *partition_cols, *order_cols, explode(changes).alias("change_kind", "changed")
    ).select(
        "response_id",
        explode("changed").alias("entry_name"),
        *partition_cols,
        "run_at",
        "change_kind"
    )


def summarize_name_usage(
    events: DataFrame, catalogs: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Count the events that reference each name and classify it as `unlisted`, `unused` or `ok`.

    `events` has one row per event with `catalog_name` and `sources`. Matching ignores surrounding spaces and ASCII case.
    """
    names_by_kind = create_map(
        lit("catalog"),
        array(_normalize_name(col("catalog_name"))),
        lit("contributor"),
        array_distinct(transform(split_comma_list("sources"), _normalize_name)),
    )
    referenced_names = events.select(
        explode(names_by_kind).alias("kind", "names")
    ).select("kind", explode("names").alias("entry_name"), lit(False).alias("listed"))
    all_names = referenced_names.union(
        catalogs.select(lit("catalog"), _normalize_name(col("catalog_name")), lit(True))
    ).union(
        contributors.select(
            lit("contributor"), _normalize_name(col("contributor_name")), lit(True)
        )
    )
    n_events = count_if(~col("listed"))
    usage_state = (
        when(~bool_or("listed"), "unlisted")
        .when(n_events == 0, "unused")
        .otherwise("ok")
    )
    return (
        all_names.filter(col("entry_name") != "")
        .groupBy("kind", "entry_name")
        .agg(n_events.alias("n_events"), usage_state.alias("usage_state"))
    )


def _normalize_name(name: Column) -> Column:
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)
