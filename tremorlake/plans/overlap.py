"""Reload with an overlap window and count the late-arriving and revised events it picks up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tremorlake.functions.times import HOUR_PARTITION_COLUMNS, HOUR_PARTITION_SCHEMA
from tremorlake.functions.values import is_newer
from tremorlake.plans.incremental import IncrementalLoad
from tremorlake.scratch import materialize

_VERSION_SCHEMA = f"id string, updated bigint, {HOUR_PARTITION_SCHEMA}"


def run_and_compare(load: IncrementalLoad, run_at: int) -> DataFrame:
    """Run a load and return before and after counts for each hourly partition it overwrote.

    `n_new` counts events not previously in any partition. `n_revised` counts events newer than every stored version.
    """
    table = load.lake.hourly_table(load.entity)
    table.recover()
    before_df = materialize(table.read_as(_VERSION_SCHEMA))
    after_df = table.read_as(_VERSION_SCHEMA, load.run(run_at).partitions)

    stored_versions_df = before_df.groupBy("id").agg(
        F.max("updated").alias("stored_updated"), lit(True).alias("known")
    )
    after_counts_df = (
        after_df.join(stored_versions_df, "id", "left")
        .groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(
            count("*").alias("rows_after"),
            count_if(col("known").isNull()).alias("n_new"),
            count_if(col("known") & is_newer("updated", "stored_updated")).alias(
                "n_revised"
            ),
        )
    )
    before_counts_df = before_df.groupBy(*HOUR_PARTITION_COLUMNS).agg(
        count("*").alias("rows_before")
    )
    return before_counts_df.join(
        after_counts_df, list(HOUR_PARTITION_COLUMNS), "right"
    ).fillna({"rows_before": 0})
