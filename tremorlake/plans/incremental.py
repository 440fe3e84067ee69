"""Incremental loading: resume from the cursor, overwrite the affected hourly partitions, then advance the cursor."""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tremorlake.functions.times import (
    epoch_millis,
    derive_hour_partitions,
    format_millis,
    time_literal,
)
from tremorlake.functions.values import as_column
from tremorlake.operators.profile import (
    drop_empty_columns,
    drop_empty_rows,
    non_null_counts,
)
from tremorlake.outcomes import APPEND, EMPTY, FAILED, OK, REPLACE_PARTITIONS, Outcome
from tremorlake.plans.windows import ResumePolicy
from tremorlake.scratch import staged
from tremorlake.sources.request import TimeWindow
from tremorlake.tables.lake import EVENTS, Lake
from tremorlake.tables.partitions import Partition

log = logging.getLogger(__name__)

# A source takes a window and the run time, and returns all rows in that window as flat columns.
# A source that allocates storage for those rows returns them through a context manager.
Source = Callable[[TimeWindow, int], DataFrame | AbstractContextManager[DataFrame]]


@dataclass(frozen=True)
class TableSource:
    """A source backed by any table. Rows with a null time are included only when the window has no start."""

    rows: DataFrame
    time_column: str = "time"

    def __call__(self, window: TimeWindow, run_at: int) -> DataFrame:
        time = as_column(self.time_column)
        data_type = self.rows.schema[self.time_column].dataType
        within_upper_bound = time < time_literal(window.end + 1, data_type)
        if window.start is None:
            return self.rows.filter(within_upper_bound | time.isNull())
        return self.rows.filter(
            within_upper_bound & (time >= time_literal(window.start, data_type))
        )


class LoadResult(NamedTuple):
    """The outcome of a load, with its requested window, batch row count and written partitions."""

    outcome: Outcome
    window: TimeWindow
    batch_rows: int
    partitions: frozenset[Partition] = frozenset()


class LoadFailedError(RuntimeError):
    """Raised when a load fails before saving its cursor. Retrying is safe and repairs the table."""

    def __init__(self, result: LoadResult):
        super().__init__(
            f"The load of {result.outcome.entity} at {format_millis(result.outcome.run_at)} failed."
        )
        self.result = result


class _Batch(NamedTuple):
    rows: DataFrame
    n_rows: int
    rejects: DataFrame | None
    last_value: int | None


@dataclass(frozen=True)
class IncrementalLoad:
    """Loads any source with a time column into the hour-partitioned bronze table `entity`.

    The time column may hold epoch milliseconds or timestamps; rows where it is null are quarantined.
    A batch without that column is appended to the run hour's partition, without overwriting rows or advancing
    the cursor. The load is stateless: every run reads its state from the lake.
    With `drop_empty`, rows whose values are all missing are dropped instead of being quarantined or appended.
    """

    lake: Lake
    source: Source
    entity: str = EVENTS
    time_column: str = "time"
    policy: ResumePolicy = ResumePolicy()
    drop_empty: bool = False

    def run(self, run_at: int) -> LoadResult:
        """Load new rows as of `run_at`."""
        cursor = self.lake.cursors.last_value(self.entity)
        return self._load(self.policy.window(cursor, run_at), run_at, cursor)

    def run_window(self, window: TimeWindow, run_at: int) -> LoadResult:
        """Load the given window, which should start on an hour boundary."""
        return self._load(window, run_at, self.lake.cursors.last_value(self.entity))

    def _load(self, window: TimeWindow, run_at: int, cursor: int | None) -> LoadResult:
        if window.start is not None and window.start > window.end:
            log.warning(
                "Nothing can be loaded: %s resumes at %d, after its window ends",
                self.entity,
                window.start,
            )
        result = LoadResult(
            Outcome(self.entity, run_at, REPLACE_PARTITIONS, FAILED),
            window,
            batch_rows=0,
        )
        try:
            with _as_context_manager(self.source(window, run_at)) as df, self._extract(
                df, run_at
            ) as batch:
                result = result._replace(batch_rows=batch.n_rows)
                outcome, partitions = self._store(batch, run_at, cursor)
                result = result._replace(outcome=outcome, partitions=partitions)
        except Exception as error:
            raise LoadFailedError(result) from error
        finally:
            log.info("%s", result.outcome)
            self.lake.run_log.record(result.outcome)
        return result

    @contextmanager
    def _extract(self, df: DataFrame, run_at: int) -> Iterator[_Batch]:
        """Stage and profile the batch in a single pass."""
        if self.drop_empty:
            df = drop_empty_rows(df, df.columns, count_as="_n_filled").drop("_n_filled")
        has_time_column = self.time_column in df.columns
        partition_time = (
            epoch_millis(df, self.time_column) if has_time_column else lit(run_at)
        )
        enriched_df = df.withColumn("_filed_at", partition_time).withColumns(
            {
                **derive_hour_partitions("_filed_at"),
                "extracted_at": lit(format_millis(run_at)),
            }
        )
        observation = Observation()
        aggregates = (
            count("*").alias("n_rows"),
            F.max("_filed_at").alias("latest"),
            non_null_counts(enriched_df).alias("filled"),
        )
        with staged(
            enriched_df.observe(observation, *aggregates).drop("_filed_at")
        ) as staged_df:
            metrics = observation.get
            column_counts = dict(
                zip(enriched_df.columns, metrics["filled"], strict=True)
            )
            yield _Batch(
                rows=drop_empty_columns(
                    staged_df.filter("partition_hour IS NOT NULL"), column_counts
                ),
                n_rows=column_counts["_filed_at"],
                rejects=(
                    staged_df.filter("partition_hour IS NULL")
                    if column_counts["_filed_at"] < metrics["n_rows"]
                    else None
                ),
                last_value=metrics["latest"] if has_time_column else None,
            )

    def _store(
        self, batch: _Batch, run_at: int, cursor: int | None
    ) -> tuple[Outcome, frozenset[Partition]]:
        table = self.lake.hourly_table(self.entity)
        if batch.rejects is not None:
            self.lake.quarantine(
                f"{self.entity}_without_time", ["extracted_at"]
            ).replace_partitions(batch.rejects)
        if batch.n_rows == 0:
            return Outcome(self.entity, run_at, REPLACE_PARTITIONS, EMPTY), frozenset()
        if batch.last_value is None:
            write_result = table.append(batch.rows)
            return (
                Outcome(self.entity, run_at, APPEND, OK, write_result.rows),
                write_result.partitions,
            )
        write_result = table.replace_partitions(batch.rows)
        if cursor is None or cursor < batch.last_value:
            cursor = batch.last_value
            self.lake.cursors.advance(self.entity, self.time_column, cursor)
        return (
            Outcome(
                self.entity, run_at, REPLACE_PARTITIONS, OK, write_result.rows, cursor
            ),
            write_result.partitions,
        )


def _as_context_manager(
    source_data: DataFrame | AbstractContextManager[DataFrame],
) -> AbstractContextManager[DataFrame]:
    return (
        nullcontext(source_data) if isinstance(source_data, DataFrame) else source_data
    )
