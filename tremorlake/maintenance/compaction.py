"""Compaction of the small files created by appends."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tremorlake.outcomes import COMPACT
from tremorlake.scratch import materialize
from tremorlake.session import session_settings
from tremorlake.tables.partitions import partition_key, collect_partitions
from tremorlake.tables.table import JOURNAL_DIR, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Each partition compacted without a shuffle adds a scan to the plan. Large partitions beyond this limit are shuffled.
MAX_DIRECT_MERGES = 64

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4

# Spark would otherwise run a union of single-partition DataFrames as a single task.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def files_per_partition(table: Table) -> DataFrame:
    """Return the file count (`n_files`) and total size (`n_bytes`) of each partition."""
    partitions = table.files().groupBy(*table.definition().partition_by)
    return partitions.agg(
        count("*").cast("int").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions that have more files than needed at `target_bytes` per file.

    Each file is written by one task. The largest partitions are coalesced directly from Parquet to avoid a far larger
    shuffle. The rewrite is journaled, so it is safe to rerun after an interruption at any point.
    Returns the `files_per_partition` statistics from before compaction.
    """
    table.recover()
    partition_columns = table.definition().partition_by
    stats_before = materialize(files_per_partition(table))
    file_targets = stats_before.withColumn(
        "_files_wanted", ceil(col("n_bytes") / target_bytes)
    )
    fragmented = file_targets.filter(col("n_files") > col("_files_wanted"))
    n_bytes = fragmented.agg(F.sum("n_bytes")).first()[0] or 0
    task_bytes = math.ceil(target_bytes / _SHUFFLE_EXPANSION_FACTOR)
    plan = fragmented.select(
        partition_key(partition_columns).alias("_partition"), "n_bytes", "_files_wanted"
    )
    large_partitions = plan.filter(col("n_bytes") > task_bytes).orderBy(
        desc("n_bytes"), "_partition"
    )
    direct_partitions = (
        large_partitions.take(MAX_DIRECT_MERGES) if partition_columns else []
    )
    direct_keys = [partition["_partition"] for partition in direct_partitions]

    def repartition_for_write(df: DataFrame) -> DataFrame:
        if not partition_columns:
            return df.repartition(math.ceil(n_bytes / target_bytes))
        keyed = df.withColumn("_partition", partition_key(partition_columns))
        if not direct_partitions:
            return _repartition_by_file_plan(keyed, plan, task_bytes)
        shuffled = _repartition_by_file_plan(
            keyed.filter(col(JOURNAL_DIR) == 0),
            plan.filter(~col("_partition").isin(direct_keys)),
            task_bytes,
        )
        coalesced = [
            df.filter(col(JOURNAL_DIR) == index).coalesce(partition["_files_wanted"])
            for index, partition in enumerate(direct_partitions, 1)
        ]
        return reduce(DataFrame.unionByName, [*coalesced, shuffled]).drop(JOURNAL_DIR)

    journal_bucket = (
        array_position(lit(direct_keys), partition_key(partition_columns))
        if direct_partitions
        else None
    )
    partitions = collect_partitions(fragmented, partition_columns)
    with session_settings(table.spark, _DISABLE_UNION_PARTITIONING_CONF):
        table.rewrite_partitions(
            partitions, lambda df: df, repartition_for_write, COMPACT, journal_bucket
        )
    return stats_before


def _repartition_by_file_plan(
    df: DataFrame, plan: DataFrame, task_bytes: int
) -> DataFrame:
    """Repartition so that each task writes whole files, totalling less than `task_bytes` excluding its last file.

    Each planned file is assigned to the task whose byte range contains the file's cumulative start offset.
    """
    n_bytes = plan.agg(F.sum("n_bytes")).first()[0] or 1
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_bytes / task_bytes)
    )
    # The plan has only one row per partition, so an unpartitioned window is safe.
    start_offset = F.sum("n_bytes").over(Window.orderBy("_partition")) - col("n_bytes")
    plan_with_offsets = plan.withColumn("_start", start_offset).withColumnRenamed(
        "n_bytes", "_bytes"
    )
    joined = df.withColumn("_row", monotonically_increasing_id()).join(
        plan_with_offsets, "_partition"
    )
    file_index = pmod(xxhash64("_row"), col("_files_wanted"))
    file_offset = col("_start") + col("_bytes") / col("_files_wanted") * file_index
    return joined.repartitionById(
        n_tasks, (file_offset / n_bytes * n_tasks).cast("int")
    ).drop("_row", *plan_with_offsets.columns)
