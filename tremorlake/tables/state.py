"""Ingestion state persisted between runs: one incremental cursor per entity and a run audit log.

Loads only append to these tables, so a crash cannot corrupt previously saved state.
"""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from tremorlake.functions.times import format_timestamp_column
from tremorlake.outcomes import OUTCOME_SCHEMA, Outcome
from tremorlake.session import as_schema, create_local_dataframe
from tremorlake.tables.table import Table

CURSOR_SCHEMA = "entity string, incremental_column string, last_value bigint"
RUN_LOG_SCHEMA = (
    "audit_id bigint, collector_id bigint, entity string, run_seq bigint, operation string, status string, "
    "row_count bigint, last_value bigint, run_time string"
)


@dataclass(frozen=True)
class CursorStore:
    """Incremental cursors per entity. A cursor is the high-water mark of its saved values, so it never decreases."""

    table: Table

    def read(self) -> DataFrame:
        """Return one cursor row per entity. Each entity retains its original `incremental_column`."""
        return (
            self.table.read_as(CURSOR_SCHEMA)
            .groupBy("entity")
            .agg(
                F.min(struct("last_value", "incremental_column"))[
                    "incremental_column"
                ].alias("incremental_column"),
                F.max("last_value").alias("last_value"),
            )
        )

    def last_value(self, entity: str) -> int | None:
        """Return the entity's cursor value, or None if none has been saved."""
        cursors_df = self.table.read_for_update()
        if cursors_df is None:
            return None
        max_row = (
            cursors_df.filter(col("entity") == entity)
            .orderBy(desc("last_value"))
            .first()
        )
        return max_row and max_row["last_value"]

    def advance(self, entity: str, incremental_column: str, last_value: int) -> None:
        """Advance the entity's cursor. Call this only after all rows up to `last_value` have been written."""
        self.save(
            create_local_dataframe(
                self.table.spark,
                [(entity, incremental_column, last_value)],
                CURSOR_SCHEMA,
            )
        )

    def save(self, cursors_df: DataFrame) -> None:
        """Advance multiple cursors in a single write."""
        self.table.append(
            cursors_df.select("entity", "incremental_column", "last_value")
        )

    def compact(self) -> None:
        """Compact the cursor table to one row per entity."""
        if self.table.read_for_update() is not None:
            self.table.overwrite(self.read())


@dataclass(frozen=True)
class RunLog:
    """Audit log with one row per dataset attempt. `run_seq` is the run timestamp, so it is stable across retries."""

    table: Table
    collector_id: int = 0

    def read(self) -> DataFrame:
        return self.table.read_as(RUN_LOG_SCHEMA)

    def record(self, *outcomes: Outcome) -> None:
        """Append the outcomes of one run."""
        self.record_all(
            create_local_dataframe(self.table.spark, outcomes, OUTCOME_SCHEMA)
        )

    def record_all(self, outcomes_df: DataFrame) -> None:
        """Append a DataFrame of `Outcome` rows as one small file, since there is only one row per run and dataset."""
        sorted_df = outcomes_df.coalesce(1).sortWithinPartitions("run_at", "entity")
        audit_columns = {
            "audit_id": expr(f"{time.time_ns()} + monotonically_increasing_id()"),
            "collector_id": expr(f"bigint({self.collector_id:d})"),
            "run_seq": expr("run_at"),
            "run_time": format_timestamp_column("run_at"),
        }
        self.table.append(
            sorted_df.withColumns(audit_columns).select(as_schema(RUN_LOG_SCHEMA).names)
        )
