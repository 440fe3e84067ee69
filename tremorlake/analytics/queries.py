"""Built-in queries for event tables and reports. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.analytics import curated, linking, reports
from tremorlake.functions.geo import has_valid_coordinates
from tremorlake.functions.geometry_text import COORDINATES
from tremorlake.functions.times import instant
from tremorlake.functions.values import finite_or_null
from tremorlake.inputs import read_input, read_versions
from tremorlake.sources.feed import current_events, is_withdrawn, meets_min_magnitude
from tremorlake.tables.lake import EVENTS, Lake


def validated_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the current events into a typed silver table and a quarantine table, and return their union."""
    lake = Lake.in_scratch(spark)
    valid_table = lake.table(EVENTS, layer="silver")
    quarantine_table = lake.quarantine("invalid_events")
    curated.publish_validated_events(
        read_versions(spark, data_dir), valid_table, quarantine_table
    )
    return quarantine_table.read().unionByName(
        valid_table.read(), allowMissingColumns=True
    )


def event_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each event with its validity interval, and return the resulting table."""
    table = Lake.in_scratch(spark).table("event_history", layer="silver")
    table.overwrite(curated.build_revision_history(read_versions(spark, data_dir)))
    return table.read()


def events_as_of_new_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of events as of the start of 2024, flagging those revised since."""
    snapshot = curated.get_events_as_of(
        curated.build_revision_history(read_versions(spark, data_dir)),
        instant("2024-01-01"),
    )
    return snapshot.selectExpr(
        "id",
        "version_no",
        "time",
        "mag",
        "status",
        "valid_to IS NOT NULL AS revised_since",
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored events at every level of the partition hierarchy."""
    return reports.rollup_by_calendar(read_input(spark, data_dir, "stored_events"))


def strongest_events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest events per catalog and UTC day."""
    is_eligible = col("time").isNotNull() & meets_min_magnitude() & ~is_withdrawn()
    events = current_events(
        read_versions(spark, data_dir),
        ["catalog_name", "mag", "time", "place"],
        is_eligible,
    )
    strongest_events = reports.get_strongest_events_per_day(events)
    return strongest_events.select(
        "id", "catalog_name", "event_day", "rank_no", "mag", "time", "place"
    )


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog's magnitude distribution and b-value for events at or above the ingestion threshold."""
    is_eligible = meets_min_magnitude() & finite_or_null("mag").isNotNull()
    events = current_events(
        read_versions(spark, data_dir), ["catalog_name", "mag"], is_eligible
    )
    return reports.compute_magnitude_distribution(events)


def activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seismic activity on a one-degree grid."""
    columns = ["catalog_name", "mag", *COORDINATES]
    return reports.aggregate_activity_by_cell(
        current_events(
            read_versions(spark, data_dir),
            columns,
            meets_min_magnitude() & has_valid_coordinates(),
        )
    )


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-degree grid cells with the largest share of feed rows."""
    return reports.find_busiest_cells(read_versions(spark, data_dir))


def cross_catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are likely duplicated in another catalog, each with its closest match."""
    is_eligible = (
        col("time").isNotNull()
        & col("catalog_name").isNotNull()
        & has_valid_coordinates()
    )
    columns = ["catalog_name", "time", "longitude", "latitude"]
    return linking.find_cross_catalog_duplicates(
        current_events(read_versions(spark, data_dir), columns, is_eligible)
    )


def event_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same earthquake, using the aliases from all event versions."""
    return linking.find_alias_groups(read_versions(spark, data_dir))


def aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's parent, mainshock and generation to distinguish aftershocks from independent events."""
    is_eligible = (
        col("time").isNotNull() & meets_min_magnitude() & has_valid_coordinates()
    )
    columns = ["mag", "time", "longitude", "latitude"]
    return linking.build_aftershock_trees(
        current_events(read_versions(spark, data_dir), columns, is_eligible)
    )
