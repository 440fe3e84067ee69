"""Migration of geometry that a legacy loader stored as Python dict reprs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tremorlake.functions.geometry_text import with_parsed_geometry
from tremorlake.functions.times import HOUR_PARTITION_COLUMNS
from tremorlake.scratch import staged
from tremorlake.tables.table import Table


def migrate_geometry(events: DataFrame, target: Table, quarantine: Table) -> None:
    """Write `events` to `target` with geometry as JSON or null, its parse status, and numeric coordinates.

    `target` may be the source table of `events`. Unparseable geometry is written to `quarantine` first.
    """
    is_malformed = col("geometry_state") == "broken"
    parsed = with_parsed_geometry(events).withColumns(
        {
            "geometry": col("geometry_json"),
            "original_geometry": when(is_malformed, col("geometry")),
        }
    )
    with staged(parsed.drop("geometry_json")) as migrated:
        quarantine.append(
            migrated.filter(is_malformed).select(
                "id", "time", *HOUR_PARTITION_COLUMNS, "original_geometry"
            )
        )
        target.overwrite(migrated.drop("original_geometry"))
