"""Plan time slices in advance to keep each request below the service's row limit."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tremorlake.functions.times import DAY_MS, SECOND_MS, floor_to
from tremorlake.session import register_module_by_value

register_module_by_value(__name__)

_PLAN_SCHEMA = "row_limit int, slice_start bigint, slice_end bigint, split_depth int, n_events bigint"
_DAY_SECONDS = DAY_MS // SECOND_MS


def plan_slices(
    events: DataFrame, start_ms: int, n_days: int, row_limits: Sequence[int]
) -> DataFrame:
    """For each row limit, split `n_days` UTC days into slices with fewer events than the limit.

    Slices that reach the limit are bisected on second boundaries. A one-second slice that still reaches it is
    flagged `still_full`. Events are pre-aggregated by second, so planning a day takes at most 86,400 rows.
    """
    end_ms = start_ms + n_days * DAY_MS
    counts_per_second_df = (
        events.where((col("time") >= start_ms) & (col("time") < end_ms))
        .groupBy(floor_to("time", SECOND_MS).alias("second"))
        .count()
    )
    # Add a zero count at each midnight so that days without events still get a slice.
    day_starts_df = events.sparkSession.range(
        start_ms, end_ms, DAY_MS, numPartitions=1
    ).select("id", lit(0))

    def plan_day(group_key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        offsets = (counts_pdf["second"] - group_key[0]) // SECOND_MS
        cumulative_counts = (
            np.bincount(offsets + 1, counts_pdf["count"], _DAY_SECONDS + 1)
            .cumsum()
            .astype(np.int64)
        )
        return pd.concat(
            slices_pdf
            for limit in row_limits
            for slices_pdf in _iter_leaf_slices(group_key[0], cumulative_counts, limit)
        )

    grouped_by_day = (
        counts_per_second_df.union(day_starts_df)
        .withColumn("day", floor_to("second", DAY_MS))
        .groupBy("day")
    )
    return grouped_by_day.applyInPandas(plan_day, _PLAN_SCHEMA).withColumn(
        "still_full", col("n_events") >= col("row_limit")
    )


def _iter_leaf_slices(
    day_start: int, cumulative_counts: np.ndarray, limit: int
) -> Iterator[pd.DataFrame]:
    """Yield the slices of one day that need no further splitting, one DataFrame per split depth."""
    starts = np.array([0])
    ends = np.array([_DAY_SECONDS])
    for depth in count():
        n_events = cumulative_counts[ends] - cumulative_counts[starts]
        needs_split = (n_events >= limit) & (ends - starts > 1)
        slice_data = {
            "slice_start": day_start + starts * SECOND_MS,
            "slice_end": day_start + ends * SECOND_MS,
            "n_events": n_events,
        }
        yield pd.DataFrame({**slice_data, "row_limit": limit, "split_depth": depth})[
            ~needs_split
        ]
        if not needs_split.any():
            return
        midpoints = (starts[needs_split] + ends[needs_split]) // 2
        starts = np.concatenate([starts[needs_split], midpoints])
        ends = np.concatenate([midpoints, ends[needs_split]])
