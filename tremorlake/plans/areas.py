"""Per-area incremental loads from the live service.

With thousands of requests some always fail, so an all-or-nothing load would never write. Here the unit of work is one
hour of one area. Each complete area-hour replaces its existing rows. Each area has its own cursor, which does not
advance past its first incomplete hour, so the next run retries that hour.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    HOUR_MS,
    SECOND_MS,
    floor_to,
    derive_hour_partitions,
)
from tremorlake.operators.latest import latest_per_key
from tremorlake.outcomes import EMPTY, FAILED, MERGE, OK, Outcome
from tremorlake.plans.incremental import LoadFailedError, LoadResult
from tremorlake.plans.live import (
    extract_fetches,
    in_requested_slice,
    land_responses,
    landing_table,
)
from tremorlake.plans.quarantine import set_aside
from tremorlake.plans.windows import ResumePolicy
from tremorlake.scratch import staged
from tremorlake.sources.extract import Extraction
from tremorlake.sources.request import TimeWindow
from tremorlake.sources.service import Service
from tremorlake.tables.lake import EVENTS, Lake
from tremorlake.tables.partitions import collect_partitions

AREA_RESPONSES = "area_responses"

_ORIGIN_COLUMNS = ("collector_id", "response_id")
_FETCH_KEYS = ["run_at", "fetch"]
_AREA_HOUR_KEYS = ["collector_id", *HOUR_PARTITION_COLUMNS]
_AREA_ENTITY = f"concat('{EVENTS}/', collector_id)"


@dataclass(frozen=True)
class AreaLoad:
    """Loads events for `areas`: one row per area, with `collector_id`, `row_limit` and an optional `area_query`.

    `area_query` holds the request parameters that select the area. An area without a cursor falls back to the events
    table's cursor, then to the lookback. The outcome is `failed` if any area has an incomplete hour. An existing table
    without `collector_id` is rejected, because its hours could not be replaced per area.
    """

    lake: Lake
    service: Service
    areas: DataFrame
    policy: ResumePolicy = ResumePolicy()

    def run(self, run_at: int) -> LoadResult:
        """Load new events for every area as of `run_at`."""
        result = LoadResult(
            Outcome(EVENTS, run_at, MERGE, FAILED),
            TimeWindow(None, run_at),
            batch_rows=0,
        )
        try:
            if (
                table_columns := self.lake.hourly_table().schema().names
            ) and "collector_id" not in table_columns:
                raise ValueError("The events table was not loaded by area.")
            with self.service.fetch_slices(
                self._hourly_slices(run_at), run_at
            ) as responses:
                landed_df = land_responses(
                    landing_table(self.lake, AREA_RESPONSES),
                    responses,
                    lit(self._attempt()),
                )
            with extract_fetches(self.lake, landed_df, _ORIGIN_COLUMNS) as extraction:
                set_aside(self.lake, extraction)
                result = self._store(extraction, result)
        except Exception as error:
            raise LoadFailedError(result) from error
        finally:
            self.lake.run_log.record(result.outcome)
        return result

    def _attempt(self) -> int:
        """Return the cursor table version as the attempt number.

        It increases whenever cursors change, so a rerun with the same `run_at` overwrites only identical requests.
        """
        definition = self.lake.cursors.table.definition()
        return definition.version if definition else 0

    def _hourly_slices(self, run_at: int) -> DataFrame:
        areas_df = self.areas.withColumn("entity", expr(_AREA_ENTITY)).join(
            self.lake.cursors.read(), "entity", "left"
        )
        cursor = coalesce("last_value", lit(self.lake.cursors.last_value(EVENTS)))
        start = floor_to(self.policy.window_start(cursor, run_at), HOUR_MS)
        end = run_at + -run_at % SECOND_MS
        hour_starts = when(start < end, sequence(start, lit(end - 1), lit(HOUR_MS)))
        slices_df = areas_df.select(
            *self.areas.columns, explode(hour_starts).alias("window_start")
        )
        return slices_df.withColumn(
            "window_end", least(col("window_start") + HOUR_MS, lit(end))
        )

    def _store(self, extraction: Extraction, initial_result: LoadResult) -> LoadResult:
        with staged(_summarize_area_hours(extraction)) as hour_stats_df:
            complete_keys_df = hour_stats_df.filter("complete AND n_rows > 0").select(
                *_AREA_HOUR_KEYS
            )
            partitions = collect_partitions(complete_keys_df, HOUR_PARTITION_COLUMNS)
            if partitions:
                batch_df = extraction.rows.filter(_in_requested_hour()).join(
                    complete_keys_df, _AREA_HOUR_KEYS, "left_semi"
                )
                self.lake.hourly_table().replace_keys(
                    complete_keys_df, extraction.events(batch_df), within=partitions
                )
            next_cursor = expr(
                "least(max(if(complete, latest, NULL)), min(if(complete, NULL, hour_start)))"
            )
            cursors_df = hour_stats_df.groupBy(expr(_AREA_ENTITY).alias("entity")).agg(
                next_cursor.alias("last_value")
            )
            self.lake.cursors.save(
                cursors_df.dropna().withColumn("incremental_column", lit("time"))
            )
            n_rows, n_gaps = hour_stats_df.selectExpr(
                "sum(if(complete, n_rows, 0))", "count_if(NOT complete)"
            ).first()
        outcome = initial_result.outcome._replace(
            status=FAILED if n_gaps else OK if n_rows else EMPTY, row_count=n_rows or 0
        )
        return initial_result._replace(
            outcome=outcome, batch_rows=outcome.row_count, partitions=partitions
        )


def rebuild_areas(lake: Lake) -> None:
    """Rebuild the events table from landed responses, using the latest complete, non-empty fetch per area and hour."""
    landed_df = landing_table(lake, AREA_RESPONSES).read()
    if landed_df is None:
        raise ValueError(f"No responses for areas have landed in {lake.root}.")
    with extract_fetches(lake, landed_df, _ORIGIN_COLUMNS) as extraction:
        latest_df = latest_per_key(
            _summarize_area_hours(extraction).filter("complete AND n_rows > 0"),
            _AREA_HOUR_KEYS,
            _FETCH_KEYS,
        )
        batch_df = extraction.rows.filter(_in_requested_hour()).join(
            latest_df, [*_FETCH_KEYS, *_AREA_HOUR_KEYS], "left_semi"
        )
        lake.hourly_table().overwrite(extraction.events(batch_df))


def _in_requested_hour() -> Column:
    """Build a predicate for events within their requested slice, excluding its end.

    An event exactly at the end of a run may start a new hour, which is deferred to the next run.
    """
    return in_requested_slice() & (col("time") < col("window_end"))


def _summarize_area_hours(extraction: Extraction) -> DataFrame:
    """Compute the `complete` flag, `n_rows` and the `latest` event time per fetch, area and hour."""
    time_in_hour = when(_in_requested_hour(), col("time"))
    hour_stats_df = extraction.rows.groupBy(
        *_FETCH_KEYS,
        "collector_id",
        floor_to("window_start", HOUR_MS).alias("hour_start"),
    ).agg(
        (count("failure_reason") == 0).alias("complete"),
        count(time_in_hour).alias("n_rows"),
        F.max(time_in_hour).alias("latest"),
    )
    return hour_stats_df.withColumns(derive_hour_partitions("hour_start"))
