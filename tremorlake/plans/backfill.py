"""Backfill historical data by day, tracking completed days so that an interrupted backfill can resume."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tremorlake.functions.times import DAY_MS, floor_to
from tremorlake.plans.incremental import IncrementalLoad, Source
from tremorlake.scratch import ScratchFolder
from tremorlake.session import create_local_dataframe
from tremorlake.sources.request import TimeWindow
from tremorlake.tables.partitions import collect_partitions
from tremorlake.tables.table import Table

_LEDGER_SCHEMA = "day_start bigint, run_at bigint"


def list_days_with_rows(df: DataFrame, time_column: str = "time") -> list[int]:
    """Return the sorted start times of the UTC days present in `time_column`."""
    days_df = df.dropna(subset=time_column).select(
        floor_to(time_column, DAY_MS).alias("day")
    )
    return sorted(int(day) for (day,) in collect_partitions(days_df, ["day"]))


@contextmanager
def source_by_day(df: DataFrame, time_column: str = "time") -> Iterator[Source]:
    """Stage `df` once, partitioned by day, and yield a source that prunes partitions to the requested window."""
    folder = ScratchFolder(df.sparkSession, "days")
    with_day_df = df.withColumn("day_start", floor_to(time_column, DAY_MS))

    def read_window(window: TimeWindow, _run_at: int) -> DataFrame:
        day_window = TimeWindow(
            window.start and max(window.start - window.start % DAY_MS, -(2**63)),
            window.end,
        )
        return staged_df.filter(
            day_window.holds(col("day_start")) & window.holds(time_column)
        ).drop("day_start")

    try:
        with_day_df.hint("rebalance", "day_start").write.partitionBy(
            "day_start"
        ).parquet(folder.path)
        staged_df = df.sparkSession.read.schema(with_day_df.schema).parquet(folder.path)
        yield read_window
    finally:
        folder.discard()


@dataclass(frozen=True)
class Backfill:
    """Runs `load` over whole UTC days, oldest first, in batches of up to `days_per_write` days.

    The cursor advances with the backfill, so incremental loads can resume from it afterwards.
    """

    load: IncrementalLoad
    days_per_write: int = 16

    @property
    def ledger(self) -> Table:
        return self.load.lake.table(
            f"{self.load.entity}_backfilled_days", layer="state"
        )

    def finished_days(self) -> set[int]:
        return set(
            list_days_with_rows(self.ledger.read_as(_LEDGER_SCHEMA), "day_start")
        )

    def run(
        self, days: Sequence[int], run_at: int, max_days: int | None = None
    ) -> list[int]:
        """Load up to `max_days` of the `days` not yet completed, and return the days still pending."""
        completed_days = self.finished_days()
        pending_days = sorted(set(days) - completed_days)
        days_to_load = pending_days[:max_days]
        for batch_days in self._steps(days_to_load, completed_days):
            self.load.run_window(
                TimeWindow(batch_days[0], min(batch_days[-1] + DAY_MS - 1, run_at)),
                run_at,
            )
            # A day still in progress will receive more events, so it is not marked as completed.
            ledger_rows = [
                (day, run_at) for day in batch_days if day + DAY_MS <= run_at
            ]
            self.ledger.append(
                create_local_dataframe(
                    self.ledger.spark, ledger_rows, _LEDGER_SCHEMA
                ).coalesce(1)
            )
        return pending_days[len(days_to_load) :]

    def _steps(
        self, days: Sequence[int], completed_days: set[int]
    ) -> Iterator[list[int]]:
        """Yield batches of days whose date range does not span a completed day."""
        for is_completed, group in groupby(
            sorted({*days, *completed_days}), completed_days.__contains__
        ):
            pending_days = [] if is_completed else list(group)
            for offset in range(0, len(pending_days), self.days_per_write):
                yield pending_days[offset : offset + self.days_per_write]
