"""Replay of quarantined features, recovering those whose time was sent as a timestamp string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr, inline, lit, struct, when

from tremorlake.functions.json_features import split_features
from tremorlake.functions.json_values import as_text
from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    HOUR_PARTITION_SCHEMA,
    derive_hour_partitions,
    parse_utc_millis,
    format_timestamp_column,
)
from tremorlake.plans.quarantine import REJECTED_FEATURES
from tremorlake.scratch import materialize, staged
from tremorlake.session import use_small_arrow_batches
from tremorlake.sources.features import extract_feature_columns, unnest_features
from tremorlake.sources.properties import flatten_discovered
from tremorlake.tables.lake import Lake
from tremorlake.tables.partitions import collect_partitions

UNRESOLVED = "unresolved"
ALREADY_STORED = "already_stored"
SUPERSEDED = "superseded"
RECOVERED = "recovered"

_REPORT_SCHEMA = f"response_id bigint, feature_index int, id string, time bigint, outcome string, {HOUR_PARTITION_SCHEMA}"
_ORIGIN_COLUMNS = ("response_id", "source_file")


def replay_quarantine(lake: Lake) -> DataFrame:
    """Append quarantined features with a parseable time string to the events table, and report each item's outcome.

    An item is `unresolved` if it lacks an id or a parseable time, `already_stored` if its id is in the table,
    `superseded` if a later valid item has the same id, and otherwise `recovered`. Only unresolved items stay in
    quarantine. The rest are deleted last, so a rerun after an interruption treats the appended events as already
    stored and creates no duplicates.
    """
    quarantine = lake.quarantine(REJECTED_FEATURES)
    table = lake.hourly_table()
    items = quarantine.read_for_update()
    if items is None:
        return quarantine.read_as(_REPORT_SCHEMA)
    table.recover()
    lineage_columns = [
        *(name for name in _ORIGIN_COLUMNS if name in items.columns),
        "feature_index",
    ]
    extracted, raw_values = extract_feature_columns(
        _parsed(items, lineage_columns), ["time"]
    )
    event_time = parse_utc_millis(expr(as_text(raw_values["time"]))).alias("time")
    with use_small_arrow_batches(lake.spark), staged(
        extracted.select("item", "run_day", "id", event_time)
    ) as parsed_items:
        classified = materialize(
            _with_outcome(parsed_items, table.read_as("id string"))
        )

    recovered = classified.filter(col("outcome") == RECOVERED).selectExpr(
        "item", "time AS _time"
    )
    if not recovered.isEmpty():
        features = _parsed(
            items.join(recovered, _item_key(lineage_columns) == recovered["item"]),
            lineage_columns,
            "_time",
        )
        passthrough_columns = ["run_at", *lineage_columns, "_time"]
        derived_columns = {
            "time": col("_time"),
            **derive_hour_partitions("_time"),
            "extracted_at": format_timestamp_column("run_at"),
        }
        with use_small_arrow_batches(lake.spark):
            flattened = flatten_discovered(
                features.select("item.*", "_time", "feature"),
                passthrough_columns,
                table.schema(),
            )
            table.append(flattened.withColumns(derived_columns).drop("run_at", "_time"))
    resolved = classified.filter(col("outcome") != UNRESOLVED)
    quarantine.replace_keys(
        resolved.select("item.*"),
        items.limit(0),
        collect_partitions(resolved, ["run_day"]),
    )

    hour_columns = {
        name: when(col("outcome") == RECOVERED, value)
        for name, value in derive_hour_partitions("time").items()
    }
    return (
        classified.withColumns(hour_columns)
        .select("item.*", "id", "time", "outcome", *HOUR_PARTITION_COLUMNS)
        .drop("run_at")
    )


def _item_key(lineage_columns: list[str]) -> Column:
    """Build the unique, sortable key of a quarantined item."""
    return struct("run_at", *lineage_columns)


def _parsed(
    items: DataFrame, lineage_columns: list[str], *passthrough_columns: str
) -> DataFrame:
    document = split_features(concat(lit('{"features":['), "feature", lit("]}")))
    documents = items.select(
        _item_key(lineage_columns).alias("item"),
        "run_day",
        *passthrough_columns,
        inline(array(document)),
    )
    return unnest_features(
        documents, ["item", "run_day", *passthrough_columns], outer=True
    )


def _with_outcome(items: DataFrame, stored: DataFrame) -> DataFrame:
    # Reduce both sides to one row per id to avoid join fan-out on heavily duplicated ids.
    valid_items = items.dropna(subset=["id", "time"])
    latest_by_id = valid_items.groupBy("id").agg(F.max("item").alias("last_item"))
    latest_by_id = materialize(
        latest_by_id.join(
            stored.distinct().withColumn("is_stored", lit(True)), "id", "left"
        )
    )
    outcome = when(col("is_stored"), ALREADY_STORED).when(
        col("item") < col("last_item"), SUPERSEDED
    )
    resolved = valid_items.join(latest_by_id, "id").select(
        *items.columns, outcome.otherwise(RECOVERED).alias("outcome")
    )
    return resolved.union(
        items.filter("id IS NULL OR time IS NULL").withColumn(
            "outcome", lit(UNRESOLVED)
        )
    )
