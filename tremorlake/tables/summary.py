"""Per-table summaries: row and partition counts from the data, and history from the definition or a run log."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct

from tremorlake.outcomes import OK
from tremorlake.session import create_local_dataframe
from tremorlake.tables.lake import Lake
from tremorlake.tables.table import Table

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "n_rows bigint, partition_columns string, n_partitions bigint, table_version bigint, last_operation string, "
    "problem string"
)


class TableSummary(NamedTuple):
    """A table's statistics and metadata, or an error message in `problem` if they could not be read."""

    n_rows: int | None = None
    partition_columns: str | None = None
    n_partitions: int | None = None
    table_version: int | None = None
    last_operation: str | None = None
    problem: str | None = None


def summarize_table(table: Table) -> TableSummary:
    """Summarize a table from storage alone. Never raises, so a summary cannot fail the calling job."""
    try:
        definition = table.definition()
        if definition is None:
            return TableSummary(problem="The table does not exist.")
        _, *size_stats = _compute_table_size(
            "", table.read(), definition.partition_by
        ).first()
        return TableSummary(*size_stats, definition.version, definition.last_operation)
    except Exception as error:
        log.exception("Summarizing %s failed", table.path)
        return TableSummary(problem=f"{type(error).__name__}: {error}".splitlines()[0])


def summarize_tables(
    tables: Mapping[str, DataFrame],
    partitioning: Mapping[str, Sequence[str]],
    run_log: DataFrame,
) -> DataFrame:
    """Return the row count, partitioning, version, last operation and cursor of each entity in `tables`.

    History includes only successful runs; the version is the `run_seq` of the latest one.
    """
    size_dfs = [
        _compute_table_size(entity, df, partitioning.get(entity, ()))
        for entity, df in tables.items()
    ]
    history = (
        run_log.filter((col("status") == OK) & col("entity").isin(*tables))
        .groupBy("entity")
        .agg(
            F.max("run_seq").alias("table_version"),
            max_by("operation", struct("run_seq", "audit_id")).alias("last_operation"),
            F.max("last_value").alias("last_value"),
        )
    )
    return reduce(DataFrame.union, size_dfs).join(history, "entity", "left")


def summarize_lake(lake: Lake, entities: Sequence[str]) -> DataFrame:
    """Run `summarize_table` on each entity's bronze table, adding `entity` and its cursor as `last_value`."""
    rows = [(entity, *summarize_table(lake.table(entity))) for entity in entities]
    summaries = create_local_dataframe(
        lake.spark, rows, f"entity string, {SUMMARY_SCHEMA}"
    )
    return summaries.join(
        lake.cursors.read().select("entity", "last_value"), "entity", "left"
    )


def _compute_table_size(
    entity: str, df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    partition_counts = df.groupBy(*partition_by).count()
    return partition_counts.agg(
        lit(entity).alias("entity"),
        coalesce(F.sum("count"), lit(0)).alias("n_rows"),
        lit(",".join(partition_by)).alias("partition_columns"),
        count_if(lit(bool(partition_by))).alias("n_partitions"),
    )
