"""Input tables for the built-in queries, each stored as `<name>.parquet` in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tremorlake.session import run_concurrently
from tremorlake.sources.feed import event_versions
from tremorlake.sources.recorded import RecordedService
from tremorlake.sources.request import EVENTS_ENDPOINT
from tremorlake.sources.responses import CATALOGS, CONTRIBUTORS
from tremorlake.sources.transport import Reply
from tremorlake.tables.lake import Lake


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the event feed."""
    return event_versions(read_input(spark, data_dir, "event_feed"))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses. Decoding is expensive, so repartition if there are fewer partitions than cores."""
    responses_df = read_input(spark, data_dir, "api_responses")
    cores = spark.sparkContext.defaultParallelism
    return (
        responses_df.repartition(cores, "response_id")
        if responses_df.rdd.getNumPartitions() < cores
        else responses_df
    )


def create_recorded_service(
    spark: SparkSession, data_dir: str, lookups_as_of: int | None = None
) -> RecordedService:
    """Create a service that replays `window_replies`.

    For a run at `lookups_as_of`, it also serves the latest lookup responses recorded at or before that time.
    """
    renames = {"area_id": "collector_id", "asked_at": "run_at"}
    constants = {"endpoint": lit(EVENTS_ENDPOINT), "error": lit(None).cast("string")}
    recordings_df = (
        read_input(spark, data_dir, "window_replies")
        .withColumnsRenamed(renames)
        .withColumns(constants)
    )
    if lookups_as_of is not None:
        lookups_df = read_input(spark, data_dir, "api_responses").filter(
            col("endpoint") != EVENTS_ENDPOINT
        )
        request_exprs = (
            "response_id AS reply_id",
            f"{lookups_as_of}L AS run_at",
            "0L AS collector_id",
            "endpoint",
        )
        as_of_df = lookups_df.filter(col("run_at") <= lookups_as_of).selectExpr(
            *request_exprs, *Reply._fields
        )
        recordings_df = recordings_df.unionByName(as_of_df, allowMissingColumns=True)
    return RecordedService(recordings=recordings_df)


def read_recorded_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area in `window_replies` with the row limit used to record its responses."""
    grouped_by_area = read_input(spark, data_dir, "window_replies").groupBy(
        col("area_id").alias("collector_id")
    )
    return grouped_by_area.agg(F.min("row_limit").alias("row_limit"))


def create_working_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a scratch lake seeded with copies of the given tables, so that jobs never modify their inputs."""
    lake = Lake.in_scratch(spark)
    target_tables = {
        "stored_events": lake.hourly_table(),
        "stored_catalogs": lake.table(CATALOGS.entity),
        "stored_contributors": lake.table(CONTRIBUTORS.entity),
        "ingest_cursors": lake.cursors.table,
        "run_audit": lake.run_log.table,
    }

    def copy_table(table_name: str) -> None:
        target_tables[table_name].append(read_input(spark, data_dir, table_name))

    run_concurrently(
        spark, *[partial(copy_table, table_name) for table_name in table_names]
    )
    return lake
