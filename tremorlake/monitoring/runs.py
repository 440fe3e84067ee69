"""Run and cursor reports from the audit log. Entries may be duplicated, and a retry keeps its `run_seq`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from tremorlake.functions.values import is_newer
from tremorlake.operators.latest import latest_per_key
from tremorlake.operators.ordered import max_before, sum_before, with_window_columns
from tremorlake.outcomes import FAILED, OK

DATASETS = ("catalogs", "contributors", "events")

_SERIES_KEYS = ["collector_id", "entity"]


def summarize_run_statuses(
    audit_log: DataFrame, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Return each dataset's latest status per collector and run, with a success flag and the datasets that are not ok."""
    attempt = struct("audit_id", "status", "row_count")
    runs = audit_log.groupBy("collector_id", "run_seq").agg(
        *[F.max(when(col("entity") == name, attempt)).alias(name) for name in datasets]
    )
    statuses = {
        name: coalesce(col(name)["status"], lit("missing")) for name in datasets
    }
    not_ok = concat_ws(
        ",", *[when(statuses[name] != OK, name) for name in sorted(datasets)]
    )
    rows_written = [
        coalesce(when(statuses[name] == OK, col(name)["row_count"]), lit(0))
        for name in datasets
    ]
    return runs.select(
        "collector_id",
        "run_seq",
        *[status.alias(f"{name}_status") for name, status in statuses.items()],
        (not_ok == "").alias("all_ok"),
        not_ok.alias("not_ok"),
        sum(rows_written).alias("rows_written"),
    )


def find_failure_streaks(audit_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed runs per collector and dataset, with its recovery time."""
    attempts = audit_log.select(
        *_SERIES_KEYS, "run_seq", "audit_id", "status", "run_time"
    )
    runs = latest_per_key(attempts, [*_SERIES_KEYS, "run_seq"], ["audit_id"])
    is_failed = col("status") == FAILED
    # Gaps and islands: a streak and the run that ends it have the same count of preceding non-failed runs.
    with_streak_id = with_window_columns(
        runs,
        _SERIES_KEYS,
        ["run_seq"],
        drawn_from=attempts,
        streak=sum_before((~is_failed).cast("int")),
    )
    failed_seq = when(is_failed, col("run_seq"))
    return (
        with_streak_id.groupBy(*_SERIES_KEYS, "streak")
        .agg(
            F.min(failed_seq).alias("first_run_seq"),
            F.max(failed_seq).alias("last_run_seq"),
            count(failed_seq).alias("n_runs"),
            min_by("run_time", "run_seq").alias("failed_since"),
            F.max(when(~is_failed, col("run_time"))).alias("recovered_at"),
        )
        .filter(col("n_runs") > 0)
        .drop("streak")
    )


def detect_cursor_faults(audit_log: DataFrame) -> DataFrame:
    """Return the audit entries whose cursor was `reset`, `moved_back`, or advanced by a run that did not write."""
    cursor_updates = audit_log.dropna(subset="last_value").select(
        "audit_id", *_SERIES_KEYS, "run_seq", "status", "last_value"
    )
    with_previous = with_window_columns(
        cursor_updates.distinct(),
        _SERIES_KEYS,
        ["run_seq", "audit_id"],
        drawn_from=cursor_updates,
        previous_high=max_before("last_value"),
    )
    cursor = col("last_value")
    high_watermark = col("previous_high")
    fault = (
        when((cursor == 0) & (high_watermark > 0), "reset")
        .when(cursor < high_watermark, "moved_back")
        .when(
            (col("status") != OK) & is_newer(cursor, high_watermark),
            "saved_without_write",
        )
    )
    return with_previous.select(
        "audit_id",
        *_SERIES_KEYS,
        "run_seq",
        fault.alias("fault"),
        "last_value",
        "previous_high",
        try_subtract(cursor, high_watermark).alias("shift_ms"),
    ).filter(col("fault").isNotNull())
