"""Dry-run helpers that preview a partition overwrite without modifying the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tremorlake.functions.times import HOUR_PARTITION_COLUMNS
from tremorlake.scratch import materialize


def get_replaced_rows(
    stored: DataFrame,
    batch: DataFrame,
    partition_by: Sequence[str] = HOUR_PARTITION_COLUMNS,
) -> DataFrame:
    """Return the stored rows in the partitions that the batch would overwrite."""
    return stored.join(
        materialize(batch.select(*partition_by).distinct()),
        list(partition_by),
        "left_semi",
    )


def get_rows_lost_by_replacement(
    stored: DataFrame,
    batch: DataFrame,
    partition_by: Sequence[str] = HOUR_PARTITION_COLUMNS,
    key: str = "id",
) -> DataFrame:
    """Return the rows that would be overwritten and whose key is null or missing from the batch."""
    batch = materialize(batch.select(key, *partition_by).distinct())
    return get_replaced_rows(stored, batch, partition_by).join(batch, key, "left_anti")


def preview_replacement(
    stored: DataFrame,
    batch: DataFrame,
    partition_by: Sequence[str] = HOUR_PARTITION_COLUMNS,
    key: str = "id",
) -> DataFrame:
    """Return one row per partition in `stored` or `batch`, showing whether it would be kept, created or replaced.

    `ids_dropped` counts the keys in a replaced partition that are missing from the entire batch.
    """
    stored_keys = stored.groupBy(key, *partition_by).agg(count("*").alias("stored"))
    batch_keys = batch.select(key).distinct().withColumn("returns", lit(True))
    flagged_keys = stored_keys.join(batch_keys, key, "left").select(
        *partition_by,
        "stored",
        (col(key).isNotNull() & col("returns").isNull()).alias("lacking"),
    )
    partition_counts = (
        flagged_keys.unionByName(batch.select(*partition_by), allowMissingColumns=True)
        .groupBy(*partition_by)
        .agg(
            coalesce(F.sum("stored"), lit(0)).alias("stored_rows"),
            count_if(col("stored").isNull()).alias("batch_rows"),
            count_if("lacking").alias("lacking"),
        )
    )
    is_unaffected = col("batch_rows") == 0
    return partition_counts.select(
        *partition_by,
        "stored_rows",
        "batch_rows",
        when(is_unaffected, "keep")
        .when(col("stored_rows") == 0, "create")
        .otherwise("replace")
        .alias("effect"),
        when(is_unaffected, col("stored_rows"))
        .otherwise(col("batch_rows"))
        .alias("rows_after"),
        when(is_unaffected, 0).otherwise(col("lacking")).alias("ids_dropped"),
    )
