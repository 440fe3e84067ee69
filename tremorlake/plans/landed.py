"""Ingest runs whose responses have already landed.

Responses that share a `run_at` form a run. All runs are applied in a single pass, with the same result as applying
them sequentially. Only the final state is written: each hourly partition gets the rows of the latest complete run
with data for it, and each lookup table gets the latest valid list.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from tremorlake.functions.times import HOUR_PARTITION_COLUMNS, HOUR_PARTITION_SCHEMA
from tremorlake.outcomes import EMPTY, FAILED, OK, OVERWRITE, REPLACE_PARTITIONS
from tremorlake.plans.live import extract_fetches, in_requested_slice
from tremorlake.plans.lookups import replace_lookup
from tremorlake.plans.quarantine import set_aside
from tremorlake.plans.report import RunReport
from tremorlake.scratch import materialize
from tremorlake.session import (
    run_concurrently,
    create_local_dataframe,
    meanwhile,
    use_small_arrow_batches,
)
from tremorlake.sources.extract import Extraction, cursor_time, extract_events
from tremorlake.sources.responses import LOOKUP_SPECS, LookupSpec, decode_responses
from tremorlake.tables.lake import EVENTS, Lake
from tremorlake.tables.summary import summarize_table
from tremorlake.tables.table import WriteResult

log = logging.getLogger(__name__)

# A step is one run's effect on a dataset. A row with a null `run_at` holds the row count before the first run.
_STEP_SCHEMA = (
    "run_at bigint, status string, row_count bigint, last_value bigint, growth bigint"
)


def ingest_landed_runs(lake: Lake, responses: DataFrame) -> RunReport:
    """Refresh both lookup tables, then load the events, and log one outcome per run and dataset.

    Each lookup uses the run's last response for it. Any failed events response fails the run's events load, since
    a partial batch would delete the other rows in its partitions. A failed dataset does not stop the others.
    The report also includes `table_rows`, the table's row count after each run, and `all_ok` per run.
    """
    runs_df = responses.select("run_at").distinct()

    def try_load(
        entity: str, operation: str, load_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        try:
            steps_df = load_fn()
        except Exception:
            log.exception("Loading %s failed", entity)
            steps_df = _build_initial_step(
                lake, summarize_table(lake.table(entity)).n_rows or 0
            )
        return _accumulate_outcomes(
            entity, operation, steps_df.join(runs_df, "run_at", "full")
        )

    def try_refresh(names: LookupSpec) -> DataFrame:
        return try_load(
            names.entity, OVERWRITE, partial(_refresh_lookup, lake, names, responses)
        )

    # The small lookup jobs underuse the cluster, so parse the events concurrently and write them afterwards.
    with meanwhile(
        lake.spark, partial(_prepare_events, lake, responses)
    ) as events_future:
        outcomes = run_concurrently(
            lake.spark, *[partial(try_refresh, lookup) for lookup in LOOKUP_SPECS]
        )
        outcomes.append(
            try_load(
                EVENTS,
                REPLACE_PARTITIONS,
                lambda: _load_events(lake, *events_future.result()),
            )
        )
    all_ok = bool_and(col("status") == OK).over(Window.partitionBy("run_at"))
    report_df = materialize(
        reduce(DataFrame.unionByName, outcomes).withColumn("all_ok", all_ok)
    )
    lake.run_log.record_all(report_df)
    return RunReport(report_df)


def rebuild_events(lake: Lake, responses: DataFrame, sliced: bool = False) -> DataFrame:
    """Rebuild the entire events table from the complete runs, and restore the cursor.

    Set `sliced` for this library's own landing table, where a run may have several fetches that succeed or fail
    independently, a truncated response makes its fetch incomplete, and adjacent slices share a boundary timestamp.
    Returns the runs that were fully or partly skipped because of a failed response; these are also quarantined.
    """
    with (
        extract_fetches(lake, responses) if sliced else extract_events(responses)
    ) as extraction:
        df, batch_keys = extraction.rows, ["run_at"]
        if sliced:
            df, batch_keys = df.filter(isnull("time") | in_requested_slice()), [
                "run_at",
                "fetch",
            ]
        _store_events(
            lake,
            replace(extraction, rows=df),
            batch_keys,
            lake.hourly_table().overwrite,
        )
        reasons = sort_array(collect_set("reason")).alias("reasons")
        skipped_table = lake.quarantine("skipped_runs")
        skipped_table.overwrite(
            extraction.failures()
            .groupBy("run_at")
            .agg(count("*").alias("n_failed"), reasons)
        )
    return skipped_table.read()


def _accumulate_outcomes(entity: str, operation: str, steps_df: DataFrame) -> DataFrame:
    """Build outcomes with a running cursor and table size from per-run steps. A run without a step counts as failed."""
    cumulative_window = Window.partitionBy("entity").orderBy("run_at")
    return (
        steps_df.withColumn("entity", lit(entity))
        .select(
            "entity",
            "run_at",
            lit(operation).alias("operation"),
            coalesce("status", lit(FAILED)).alias("status"),
            coalesce("row_count", lit(0)).alias("row_count"),
            when(
                col("status") == OK, F.max("last_value").over(cumulative_window)
            ).alias("last_value"),
            F.sum("growth").over(cumulative_window).alias("table_rows"),
        )
        .filter(col("run_at").isNotNull())
    )


def _build_initial_step(
    lake: Lake, n_rows: int, cursor: int | None = None
) -> DataFrame:
    return create_local_dataframe(
        lake.spark, [(None, None, None, cursor, n_rows)], _STEP_SCHEMA
    )


def _refresh_lookup(lake: Lake, names: LookupSpec, responses: DataFrame) -> DataFrame:
    endpoint_df = responses.filter(col("endpoint") == names.entity)
    latest_ids_df = endpoint_df.groupBy("run_at").agg(
        F.max("response_id").alias("response_id")
    )
    decoded_df = decode_responses(
        endpoint_df.join(latest_ids_df, "response_id", "left_semi")
    )
    with use_small_arrow_batches(lake.spark):
        snapshots_df = materialize(
            decoded_df.select(
                "response_id", "run_at", "endpoint", "status", "n_items", "entries"
            )
        )

    existing_df = lake.table(names.entity).read_for_update()
    n_existing = 0 if existing_df is None else existing_df.count()
    replace_lookup(lake, names, snapshots_df)

    previous_count = lag("n_items", default=n_existing).over(
        Window.partitionBy("status").orderBy("run_at")
    )
    row_delta = when(col("status") == OK, col("n_items") - previous_count)
    steps_df = snapshots_df.select(
        "run_at", "status", col("n_items").alias("row_count"), row_delta.alias("growth")
    )
    return _build_initial_step(lake, n_existing).unionByName(
        steps_df, allowMissingColumns=True
    )


def _prepare_events(lake: Lake, responses: DataFrame) -> list:
    """Return the extraction, the row count of each existing hourly partition, and the cursor."""
    table = lake.hourly_table()
    table.recover()
    existing_counts_df = (
        table.read_as(HOUR_PARTITION_SCHEMA)
        .groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )
    return run_concurrently(
        lake.spark,
        partial(extract_events, responses, stored=table.schema()),
        partial(materialize, existing_counts_df),
        partial(lake.cursors.last_value, EVENTS),
    )


def _load_events(
    lake: Lake,
    extraction: Extraction,
    existing_counts_df: DataFrame,
    cursor: int | None,
) -> DataFrame:
    with extraction:
        hour_stats_df = _store_events(
            lake, extraction, ["run_at"], lake.hourly_table().replace_partitions
        )

    writes_df = hour_stats_df.filter("loaded").unionByName(
        existing_counts_df, allowMissingColumns=True
    )
    previous_count = lag("n_rows", default=0).over(
        Window.partitionBy(*HOUR_PARTITION_COLUMNS).orderBy("run_at")
    )
    steps_df = (
        writes_df.withColumn("growth", col("n_rows") - previous_count)
        .unionByName(
            hour_stats_df.filter("NOT loaded").select("run_at", "failed", "loaded"),
            allowMissingColumns=True,
        )
        .groupBy("run_at")
        .agg(
            when(bool_or("loaded"), OK)
            .when(bool_or("failed"), FAILED)
            .otherwise(EMPTY)
            .alias("status"),
            F.sum("n_rows").alias("row_count"),
            F.max("last_value").alias("last_value"),
            F.sum("growth").alias("growth"),
        )
    )
    return _build_initial_step(lake, 0, cursor).unionByName(steps_df)


def _summarize_batch_hours(
    extraction: Extraction, batch_keys: Sequence[str]
) -> DataFrame:
    """Compute the row count, cursor value and status flags per batch and hour.

    `failed` marks a batch with any failure, `loaded` a non-empty hour of a successful batch, and `final` the latest
    loaded batch for that hour.
    """
    hour_stats_df = extraction.rows.groupBy(*batch_keys, *HOUR_PARTITION_COLUMNS).agg(
        count("time").alias("n_rows"),
        F.max(cursor_time()).alias("last_value"),
        count("failure_reason").alias("failed"),
    )
    has_failures = F.sum("failed").over(Window.partitionBy(*batch_keys)) > 0
    flagged_df = hour_stats_df.withColumns(
        {"failed": has_failures, "loaded": ~has_failures & (col("n_rows") > 0)}
    )
    latest_batch = F.max(when(col("loaded"), struct(*batch_keys))).over(
        Window.partitionBy(*HOUR_PARTITION_COLUMNS)
    )
    return flagged_df.withColumn("final", struct(*batch_keys) == latest_batch)


def _store_events(
    lake: Lake,
    extraction: Extraction,
    batch_keys: Sequence[str],
    write_fn: Callable[[DataFrame], WriteResult],
) -> DataFrame:
    """Write the latest successful batch for each hour and quarantine bad records, then advance the cursor.

    `batch_keys` define which responses are loaded together, and in which order.
    Returns the output of `_summarize_batch_hours`.
    """
    observation = Observation()
    aggregates = bool_or("loaded").alias("any"), F.max(
        when(col("loaded"), col("last_value"))
    ).alias("cursor")
    hour_stats_df = materialize(
        _summarize_batch_hours(extraction, batch_keys).observe(observation, *aggregates)
    )
    metrics = observation.get

    def write_latest_batches() -> None:
        if metrics["any"]:
            write_fn(
                extraction.events(
                    extraction.rows.join(
                        hour_stats_df.filter("final"),
                        [*batch_keys, *HOUR_PARTITION_COLUMNS],
                        "left_semi",
                    )
                )
            )

    run_concurrently(
        lake.spark, write_latest_batches, partial(set_aside, lake, extraction)
    )
    if metrics["cursor"] is not None:
        lake.cursors.advance(EVENTS, "time", metrics["cursor"])
    return hour_stats_df
