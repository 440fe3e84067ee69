"""Typed, validated tables derived from the raw feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, nullif, struct, substring_index, when

from tremorlake.functions.geo import has_valid_coordinates
from tremorlake.functions.geometry_text import COORDINATES
from tremorlake.functions.times import HOUR_MS, as_timestamp, floor_to
from tremorlake.operators.latest import latest_per_key
from tremorlake.operators.ordered import (
    lead_value,
    lag_value,
    rows_before,
    with_window_columns,
)
from tremorlake.scratch import staged
from tremorlake.session import run_concurrently
from tremorlake.sources.feed import current_events, is_withdrawn
from tremorlake.tables.table import Table


def validate_events(versions: DataFrame) -> DataFrame:
    """Return one typed row per current event, with `reject_reason` set to the first failed check, if any."""
    events = current_events(
        versions, ["published_at", "time", "mag", "place", "status", *COORDINATES]
    )
    region = btrim(substring_index("place", ",", -1), lit(" \t\r\n"))
    reject_reason = (
        when(is_withdrawn(), "deleted")
        .when(col("time").isNull(), "no_time")
        .when(col("time") > col("published_at"), "future_time")
        .when(col("mag").isNull(), "no_magnitude")
        .when(col("longitude").isNull() | col("latitude").isNull(), "no_location")
        .when(~has_valid_coordinates(), "out_of_range")
    )
    return events.select(
        "id",
        as_timestamp("time").alias("event_time"),
        "mag",
        *COORDINATES,
        nullif(region, lit("")).alias("region_name"),
        reject_reason.alias("reject_reason"),
    )


def publish_validated_events(
    versions: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite the valid and quarantine tables, writing each current event to exactly one of them."""
    with staged(validate_events(versions)) as events:
        run_concurrently(
            events.sparkSession,
            partial(
                valid_table.overwrite,
                events.filter(col("reject_reason").isNull()).drop("reject_reason"),
            ),
            partial(
                quarantine_table.overwrite,
                events.filter(col("reject_reason").isNotNull()),
            ),
        )


def build_revision_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event, versioned by `updated`, with changes from the previous version."""
    keyed_versions = versions.dropna(subset=["id", "updated"]).select(
        "id", "updated", "message_id", "time", "mag", "status"
    )
    ordered_versions = with_window_columns(
        latest_per_key(keyed_versions, ["id", "updated"], ["message_id"]),
        ["id"],
        ["updated"],
        drawn_from=keyed_versions,
        n_earlier=rows_before(),
        valid_to=lead_value("updated"),
        before=lag_value(struct("time", "mag")),
    )
    return ordered_versions.select(
        "id",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        col("updated").alias("valid_from"),
        "valid_to",
        "time",
        "mag",
        "status",
        (col("mag") - col("before.mag")).alias("mag_change"),
        (floor_to("time", HOUR_MS) != floor_to(col("before.time"), HOUR_MS)).alias(
            "hour_moved"
        ),
    )


def get_events_as_of(history: DataFrame, as_of_ms: int) -> DataFrame:
    """Return the version of each event valid at `as_of_ms`, given the output of `build_revision_history`."""
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ms)
    return history.filter((col("valid_from") <= as_of_ms) & not_expired)
