"""Compute the time window of the next incremental load from its cursor."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, greatest, lit, when

from tremorlake.functions.times import HOUR_MS, floor_to
from tremorlake.sources.feed import meets_min_magnitude
from tremorlake.sources.request import MIN_MAGNITUDE, TimeWindow

TRACKS_TIME = "properties.time"
TRACKS_UPDATED = "properties.updated"


@dataclass(frozen=True)
class ResumePolicy:
    """Rules for choosing the start of a load window.

    A missing or zero cursor means an initial load, which looks back `lookback_hours` (unbounded if None).
    Later runs start `overlap_hours` before the cursor's hour to pick up late-arriving and revised events.

    Loads overwrite entire hourly partitions, so they must fetch whole hours. An `align_ms` below one hour resumes
    closer to the cursor but loses the earlier rows in that partition.
    """

    lookback_hours: int | None = 24
    overlap_hours: int = 0
    align_ms: int = HOUR_MS

    def window(self, cursor: int | None, run_at: int) -> TimeWindow:
        """Return the load window for a run at `run_at`."""
        if not cursor:
            return TimeWindow(self._first_start(run_at), run_at)
        return TimeWindow(
            cursor - cursor % self.align_ms - self.overlap_hours * HOUR_MS, run_at
        )

    def window_start(self, cursor: Column, run_at: int) -> Column:
        """Return the start of `window` as a column expression over `cursor`."""
        resume_start = floor_to(cursor, self.align_ms) - self.overlap_hours * HOUR_MS
        return when(cursor != 0, resume_start).otherwise(lit(self._first_start(run_at)))

    def _first_start(self, run_at: int) -> int | None:
        return (
            None
            if self.lookback_hours is None
            else run_at - self.lookback_hours * HOUR_MS
        )


def plan_catalog_cursors(
    versions: DataFrame,
    cursors: DataFrame,
    run_at: int,
    policy: ResumePolicy = ResumePolicy(),
    min_magnitude: float = MIN_MAGNITUDE,
) -> DataFrame:
    """Compute the load window, message count and next cursor for each entity and catalog.

    A cursor tracks `updated` if its `incremental_column` specifies it, and `time` otherwise. It never decreases.
    """
    window_start = policy.window_start(col("last_value"), run_at)
    messages_df = versions.filter(
        (col("published_at") <= run_at) & meets_min_magnitude(min_magnitude)
    ).select(col("catalog_name").alias("entity"), "message_id", "time", "updated")
    incremental_value = when(
        col("incremental_column") == TRACKS_UPDATED, col("updated")
    ).otherwise(col("time"))
    batch_stats_df = (
        messages_df.join(cursors, "entity", "left")
        .filter(
            incremental_value.between(coalesce(window_start, incremental_value), run_at)
        )
        .groupBy("entity")
        .agg(
            count_distinct("message_id").alias("n_messages"),
            F.max(incremental_value).alias("batch_value"),
        )
    )
    catalogs_df = (
        versions.select(col("catalog_name").alias("entity")).dropna().distinct()
    )
    new_catalogs_df = catalogs_df.join(cursors, "entity", "left_anti").withColumn(
        "incremental_column", lit(TRACKS_TIME)
    )
    return (
        cursors.unionByName(new_catalogs_df, allowMissingColumns=True)
        .join(batch_stats_df, "entity", "left")
        .select(
            "entity",
            "incremental_column",
            (coalesce("last_value", lit(0)) == 0).alias("first_run"),
            window_start.alias("window_start"),
            coalesce("n_messages", lit(0)).alias("n_messages"),
            greatest("last_value", "batch_value").alias("last_value"),
        )
    )
