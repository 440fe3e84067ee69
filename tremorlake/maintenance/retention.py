"""Retention policy for the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, stack, struct, when

from tremorlake.functions.times import HOUR_MS, format_millis
from tremorlake.outcomes import OK
from tremorlake.tables.state import RunLog

RETENTION_HOURS = 168


def select_retained_entries(
    entries: DataFrame, now_ms: int, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Return the distinct log entries to retain, with the reason in `kept_for`.

    In addition to `recent` entries, each collector and entity retains its `last_write` and the entry with its highest
    `cursor`, regardless of age, so that trimming does not change table summaries or cursors.
    """
    last_write_id = F.max(struct("run_seq", "audit_id"))["audit_id"]
    cursor_entry_id = F.max(
        when(col("last_value").isNotNull(), struct("last_value", "audit_id"))
    )["audit_id"]
    reasons = stack(
        lit(2),
        "last_write",
        lit("last_write"),
        nullif("cursor", "last_write"),
        lit("cursor"),
    )
    pinned = (
        entries.filter(col("status") == OK)
        .groupBy("collector_id", "entity")
        .agg(last_write_id.alias("last_write"), cursor_entry_id.alias("cursor"))
        .select(reasons.alias("audit_id", "kept_for"))
    )
    is_recent = col("run_time") >= format_millis(now_ms - retention_hours * HOUR_MS)
    return (
        entries.distinct()
        .join(pinned, "audit_id", "left")
        .withColumn("kept_for", when(is_recent, "recent").otherwise(col("kept_for")))
        .filter(col("kept_for").isNotNull())
    )


def trim_run_log(
    run_log: RunLog, now_ms: int, retention_hours: int = RETENTION_HOURS
) -> None:
    """Overwrite the log with the entries returned by `select_retained_entries`."""
    entries = run_log.table.read_for_update()
    if entries is not None:
        run_log.table.overwrite(
            select_retained_entries(entries, now_ms, retention_hours).drop("kept_for")
        )
