"""Deduplication of events tables after replays and revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tremorlake.functions.times import HOUR_PARTITION_COLUMNS
from tremorlake.operators.latest import latest_per_key
from tremorlake.outcomes import DEDUPLICATE
from tremorlake.scratch import materialize
from tremorlake.tables.partitions import collect_partitions
from tremorlake.tables.table import Table

# For each event, keep the row that sorts highest by these columns.
DEDUP_ORDER = ("updated", "extracted_at", "time", *HOUR_PARTITION_COLUMNS)


def remove_duplicates(table: Table) -> DataFrame:
    """Keep one row per non-null id, rewriting only the hourly partitions that have rows to delete.

    Returns `id` and `n_removed` for each duplicated id.
    """
    stored = table.read_for_update()
    id_hour_keys = ["id", *HOUR_PARTITION_COLUMNS]
    # An ordering column may be missing, because loads drop columns that have always been null.
    order_columns = [name for name in DEDUP_ORDER if name in stored.columns]
    # After aggregation each id has at most one row per hour, however many duplicates it has.
    id_window = Window.partitionBy("id")
    duplicates = materialize(
        stored.filter(col("id").isNotNull())
        .groupBy(*id_hour_keys)
        .agg(count("*").alias("n_rows"), F.max(struct(*order_columns)).alias("best"))
        .withColumns(
            {
                "n_removed": F.sum("n_rows").over(id_window) - 1,
                "wins": col("best") == F.max("best").over(id_window),
            }
        )
        .filter(col("n_removed") > 0)
        .drop("best")
    )
    affected_groups = duplicates.filter(~col("wins") | (col("n_rows") > 1))

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_rows = latest_per_key(
            df.join(affected_groups.filter("wins"), id_hour_keys, "left_semi"),
            ["id"],
            order_columns,
        )
        return df.join(affected_groups, id_hour_keys, "left_anti").unionByName(
            latest_rows
        )

    table.rewrite_partitions(
        collect_partitions(affected_groups, HOUR_PARTITION_COLUMNS),
        deduplicate,
        operation=DEDUPLICATE,
    )
    return duplicates.filter("wins").select("id", "n_removed")
