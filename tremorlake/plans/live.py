"""End-to-end ingestion from the live service: refresh both lookup tables, then load the events."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tremorlake.functions.times import format_date_column
from tremorlake.functions.values import is_true
from tremorlake.outcomes import FAILED, OUTCOME_SCHEMA, OVERWRITE, Outcome
from tremorlake.plans.incremental import IncrementalLoad, LoadFailedError, LoadResult
from tremorlake.plans.lookups import replace_lookup
from tremorlake.plans.quarantine import set_aside
from tremorlake.plans.report import RunReport
from tremorlake.plans.windows import ResumePolicy
from tremorlake.session import run_concurrently, create_local_dataframe
from tremorlake.sources.extract import Extraction, extract_documents
from tremorlake.sources.request import TimeWindow
from tremorlake.sources.responses import (
    LOOKUP_SPECS,
    LookupSpec,
    decode_event_responses,
    decode_responses,
    is_truncated,
)
from tremorlake.sources.service import Service
from tremorlake.tables.lake import Lake
from tremorlake.tables.table import Table

log = logging.getLogger(__name__)

TRUNCATED = "cut_short"


class IncompleteWindowError(RuntimeError):
    """Raised when part of a window could not be fetched. Loading the partial data would delete existing events."""


class EventLoad(Protocol):
    """Loads new events as of a given time, and logs the outcome."""

    def run(self, run_at: int) -> LoadResult: ...


def landing_table(lake: Lake, name: str = "responses") -> Table:
    """Return the table of raw responses from all live runs. Repeating a fetch overwrites its earlier responses."""
    return lake.table(name, ["run_day", "run_at", "fetch"], layer="landing")


def land_responses(table: Table, responses: DataFrame, fetch_id: Column) -> DataFrame:
    """Write raw responses to a landing table, and read back the written partitions."""
    write_result = table.replace_partitions(
        responses.withColumns(
            {"run_day": format_date_column("run_at"), "fetch": fetch_id}
        )
    )
    return table.read_partitions(write_result.partitions)


def extract_fetches(
    lake: Lake, landed_df: DataFrame, origin_columns: tuple[str, ...] = ("response_id",)
) -> Extraction:
    """Parse landing table rows. A response at the row limit counts as failed unless the next page was requested."""
    is_continued = (
        is_true(col("continued")) if "continued" in landed_df.columns else lit(False)
    )
    reason = coalesce("reason", when(is_truncated() & ~is_continued, TRUNCATED))
    features = when(reason.isNull(), col("features"))
    decoded_df = decode_event_responses(landed_df).withColumns(
        {"reason": reason, "features": features}
    )
    context_columns = ["fetch", "window_start", "window_end"]
    return extract_documents(
        decoded_df,
        origin_columns,
        stored=lake.hourly_table().schema(),
        context=context_columns,
    )


def in_requested_slice() -> Column:
    """Build a predicate for features whose time falls within their requested slice.

    An event on the boundary between two slices is returned twice, and is assigned to the later slice. An event returned
    for the wrong slice stays in the landing table only, since loading it alone would overwrite its hourly partition.
    """
    time = col("time")
    end = col("window_end")
    run_at = col("run_at")
    return time.between(col("window_start"), run_at) & ((time < end) | (end == run_at))


@dataclass(frozen=True)
class ServiceSource:
    """Fetches a window from the service, lands the raw responses, and decodes them from the landing table."""

    lake: Lake
    service: Service

    @contextmanager
    def __call__(self, window: TimeWindow, run_at: int) -> Iterator[DataFrame]:
        with self.service.fetch_window(self.lake.spark, window, run_at) as responses:
            landed_df = land_responses(
                landing_table(self.lake), responses, lit(f"events-from-{window.start}")
            )
        with extract_fetches(self.lake, landed_df) as extraction:
            if extraction.n_failures:
                raise IncompleteWindowError(
                    f"{extraction.n_failures} requests failed or were cut short in {window}."
                )
            if extraction.n_time_keys:
                set_aside(self.lake, extraction)
                yield extraction.flatten(
                    extraction.rows.filter(in_requested_slice() & window.holds("time"))
                )
            else:
                yield extraction.flatten(
                    extraction.rows.dropna(subset="feature_index")
                ).drop("time")


def run_ingestion(
    lake: Lake,
    service: Service,
    run_at: int,
    policy: ResumePolicy = ResumePolicy(),
    load: EventLoad | None = None,
) -> RunReport:
    """Refresh both lookup tables and load the new events. A failed dataset does not stop the others.

    `load` defaults to a service-wide incremental load using `policy`.
    """
    outcomes = _refresh_lookups(lake, service, run_at)
    try:
        lake.run_log.record(*outcomes)
    except Exception:
        log.exception("Logging the outcome of the lookup tables failed")
    load = load or IncrementalLoad(lake, ServiceSource(lake, service), policy=policy)
    try:
        result, error = load.run(run_at), None
    except LoadFailedError as failure:
        log.exception("Loading the events failed")
        result, error = failure.result, failure
    return RunReport(
        create_local_dataframe(lake.spark, [*outcomes, result.outcome], OUTCOME_SCHEMA),
        error,
    )


def _refresh_lookups(lake: Lake, service: Service, run_at: int) -> list[Outcome]:
    def handle_failure(lookup: LookupSpec) -> Outcome:
        log.exception("Refreshing %s failed", lookup.entity)
        return Outcome(lookup.entity, run_at, OVERWRITE, FAILED)

    def try_refresh(lookup: LookupSpec, responses: DataFrame) -> Outcome:
        try:
            return replace_lookup(lake, lookup, decode_responses(responses))
        except Exception:
            return handle_failure(lookup)

    try:
        # Land both lookups in a single write, because tables do not support concurrent writers.
        landed_df = land_responses(
            landing_table(lake),
            service.fetch_lists(lake.spark, LOOKUP_SPECS, run_at),
            col("endpoint"),
        )
    except Exception:
        return [handle_failure(lookup) for lookup in LOOKUP_SPECS]
    return run_concurrently(
        lake.spark,
        *[partial(try_refresh, lookup, landed_df) for lookup in LOOKUP_SPECS],
    )
