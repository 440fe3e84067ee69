"""The event feed: one row per published version of an event, with `geometry` and `properties` as structs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnan,
    max_by,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from tremorlake.functions.geometry_text import COORDINATES
from tremorlake.functions.values import is_true, nan_to_null_sql, quoted
from tremorlake.sources.request import MIN_MAGNITUDE, TimeWindow

# Ordering columns for the versions of an event. Greater values are newer, and nulls sort lowest.
VERSION_ORDER = ("updated", "message_id")

# Events at or above this magnitude raise an alert and are expected to have aftershocks.
STRONG_MAGNITUDE = 5.0

# Each ID is broadcast as an 8-byte hash.
MAX_BROADCAST_IDS = 2_000_000

_TAIL_FRACTIONS = (0.001, 0.01, 0.1)
_QUANTILE_ACCURACY = 4_000


def payload_columns(feed: DataFrame) -> list[str]:
    """Return the names of the event payload columns, excluding message metadata."""
    return ["id", "geometry", *feed.schema["properties"].dataType.names]


def event_versions(feed: DataFrame) -> DataFrame:
    """Flatten the feed: properties become columns, geometry becomes JSON text and coordinates, NaN becomes null."""
    properties = feed.schema["properties"].dataType
    return feed.selectExpr(
        "message_id",
        "catalog_name",
        "published_at",
        "id",
        "to_json(geometry, map('ignoreNullFields', 'false')) AS geometry",
        *[
            f"{nan_to_null_sql(field, 'properties')} AS {quoted(field.name)}"
            for field in properties
        ],
        *[
            f"nanvl(get(geometry.coordinates, {index}), NULL) AS {name}"
            for index, name in enumerate(COORDINATES)
        ],
    )


def meets_min_magnitude(magnitude: float = MIN_MAGNITUDE) -> Column:
    """Return whether `mag` is at least `magnitude`. Null and NaN never match."""
    return (col("mag") >= magnitude) & ~isnan("mag")


def is_withdrawn() -> Column:
    """Return whether a version's `status` marks the event as deleted."""
    return col("status").eqNullSafe("deleted")


def event_struct(columns: Sequence[str]) -> Column:
    """Pack all `columns` except `id` into a struct, so that their values come from the same version."""
    return expr(
        f"struct({', '.join(quoted(name) for name in columns if name != 'id')})"
    )


def current_events(
    versions: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Return `id` and `columns` from the latest version of each event, if that version satisfies `condition`.

    There is no fallback to an older version when the latest one fails the condition.
    """
    # Versions that fail the condition are only needed to supersede older ones, so shuffle them with a null payload.
    event = (
        event_struct(columns)
        if condition is None
        else when(condition, event_struct(columns))
    )
    return _get_latest_versions(
        versions.select("id", *VERSION_ORDER, event.alias("event"))
    )


def get_latest_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` latest events, numbered by `row_no`. `n_matching` above `limit` indicates truncation."""
    # Pre-filter on an approximate quantile that is guaranteed to leave enough events, even allowing for its error.
    # Otherwise every task would send its own top `limit` rows to the final task.
    quantiles = percentile_approx(
        "time", [1 - fraction for fraction in _TAIL_FRACTIONS], _QUANTILE_ACCURACY
    )
    safe_cutoffs = [
        when(count("time") * fraction >= 2 * limit, quantiles[index])
        for index, fraction in enumerate(_TAIL_FRACTIONS)
    ]
    summary_df = events.agg(
        struct(
            count("time").alias("total"),
            coalesce(*safe_cutoffs, F.min("time")).alias("floor"),
        )
    )

    sort_order = (desc("time"), asc("id"))
    latest_df = (
        events.filter(col("time") >= summary_df.scalar()["floor"])
        .orderBy(*sort_order)
        .limit(limit)
    )
    row_no = row_number().over(Window.orderBy(*sort_order))
    return latest_df.withColumns(
        {"row_no": row_no, "n_matching": summary_df.scalar()["total"]}
    )


@dataclass(frozen=True)
class FeedSource:
    """Serves load requests from the feed, reproducing the service's results as of the run time."""

    feed: DataFrame
    min_magnitude: float = MIN_MAGNITUDE

    def __call__(self, window: TimeWindow, run_at: int) -> DataFrame:
        versions = event_versions(self.feed).filter(col("published_at") <= run_at)
        matches_request = window.holds("time") & meets_min_magnitude(self.min_magnitude)
        event = event_struct(payload_columns(self.feed))
        # The time filter prunes all three scans of the window: two narrow ones for its count and IDs, and one of all
        # columns. The rest of the feed is scanned once, reading only a few columns.
        candidates_df = versions.filter(matches_request).select(
            "id", *VERSION_ORDER, event.alias("event")
        )
        other_versions_df = versions.filter(~is_true(matches_request)).select(
            "id", *VERSION_ORDER
        )
        if candidates_df.count() <= MAX_BROADCAST_IDS:
            # Common case, a short window of a large feed: broadcast its IDs to shuffle only versions of those events.
            candidate_ids_df = broadcast(
                candidates_df.select(xxhash64("id").alias("id_hash"))
            )
            other_versions_df = other_versions_df.join(
                candidate_ids_df, expr("xxhash64(id) = id_hash"), "left_semi"
            )
        return _get_latest_versions(
            candidates_df.unionByName(other_versions_df, allowMissingColumns=True)
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = max_by("event", struct(*VERSION_ORDER)).alias("event")
    events = versions.filter(col("id").isNotNull()).groupBy("id").agg(latest_version)
    return events.filter(col("event").isNotNull()).select("id", "event.*")
