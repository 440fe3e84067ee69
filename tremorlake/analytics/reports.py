"""Reports on seismic activity."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    floor,
    get,
    grouping_id,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
)

from tremorlake.functions.geo import has_valid_coordinates
from tremorlake.functions.times import HOUR_PARTITION_COLUMNS, format_date_column
from tremorlake.functions.values import nan_to_null
from tremorlake.session import create_local_dataframe
from tremorlake.sources.request import MIN_MAGNITUDE

_GRAINS = ("all", "year", "month", "day", "hour")


def rollup_by_calendar(stored: DataFrame) -> DataFrame:
    """Roll up row and distinct id counts, magnitudes and last extraction time by hour, day, month, year and overall."""
    grouping_sets = [HOUR_PARTITION_COLUMNS[:depth] for depth in range(len(_GRAINS))]
    grain = get(
        lit(list(_GRAINS)), len(HOUR_PARTITION_COLUMNS) - bit_count(grouping_id())
    ).alias("grain")
    mag = nan_to_null("mag")
    # Most metrics roll up from small hourly pre-aggregates. Only the distinct id count needs all rows at every grain.
    hourly_totals = stored.groupBy(*HOUR_PARTITION_COLUMNS, "extracted_at").agg(
        count("*").alias("n_rows"),
        F.max(mag).alias("max_mag"),
        F.sum(mag).alias("sum_mag"),
        count(mag).alias("n_mag"),
    )
    totals = hourly_totals.groupingSets(grouping_sets, *HOUR_PARTITION_COLUMNS).agg(
        grain,
        F.sum("n_rows").alias("n_rows"),
        F.max("max_mag").alias("max_mag"),
        try_divide(F.sum("sum_mag"), F.sum("n_mag")).alias("mean_mag"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    id_counts = stored.groupingSets(grouping_sets, *HOUR_PARTITION_COLUMNS).agg(
        grain, count_distinct("id").alias("n_ids")
    )
    # Grouping sets return no rows for an empty table, so add a default grand total row.
    default_total = create_local_dataframe(
        stored.sparkSession,
        [("all", 0, 0)],
        "grain string, n_rows bigint, n_ids bigint",
    )
    combined = totals.unionByName(id_counts, allowMissingColumns=True).unionByName(
        default_total, allowMissingColumns=True
    )
    metric_columns = ("n_rows", "n_ids", "max_mag", "mean_mag", "last_extracted_at")
    return combined.groupBy("grain", *HOUR_PARTITION_COLUMNS).agg(
        *[F.max(name).alias(name) for name in metric_columns]
    )


def get_strongest_events_per_day(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` strongest events per catalog and UTC day, breaking ties by earliest time, then smallest id."""
    # Spark applies the rank limit in each task before the shuffle, so even a skewed day shuffles few rows.
    rank_window = Window.partitionBy("catalog_name", "event_day").orderBy(
        desc("mag"), "time", "id"
    )
    ranked = events.withColumn("event_day", format_date_column("time")).withColumn(
        "rank_no", row_number().over(rank_window)
    )
    return ranked.filter(col("rank_no") <= top_n)


def compute_magnitude_distribution(
    events: DataFrame, threshold: float = MIN_MAGNITUDE, bin_width: float = 0.5
) -> DataFrame:
    """Count events per catalog and magnitude bin, with a cumulative count of that bin and all higher ones.

    Expects events at or above `threshold`.
    `b_value` is the maximum-likelihood slope of the Gutenberg-Richter law (Aki, 1965).
    """
    bins = events.groupBy(
        "catalog_name", (col("mag") - pmod("mag", lit(bin_width))).alias("mag_bin")
    ).agg(count("*").alias("n_events"), F.sum(col("mag") - threshold).alias("excess"))
    catalog_window = Window.partitionBy("catalog_name")
    mean_excess = F.sum("excess").over(catalog_window) / F.sum("n_events").over(
        catalog_window
    )
    return bins.select(
        "catalog_name",
        "mag_bin",
        "n_events",
        F.sum("n_events")
        .over(catalog_window.orderBy(desc("mag_bin")))
        .alias("n_at_least"),
        try_divide(lit(math.log10(math.e)), mean_excess).alias("b_value"),
    )


def aggregate_activity_by_cell(events: DataFrame) -> DataFrame:
    """Compute event and catalog counts, maximum magnitude, mean depth and released energy per one-degree cell.

    Expects events with valid coordinates.
    """
    cell_lon = (pmod(floor("longitude") + 180, lit(360)) - 180).cast("int")
    cell_lat = least(floor("latitude"), lit(89)).cast("int")
    return events.groupBy(cell_lon.alias("cell_lon"), cell_lat.alias("cell_lat")).agg(
        count("*").alias("n_events"),
        count_distinct("catalog_name").alias("n_catalogs"),
        F.max("mag").alias("max_mag"),
        avg("depth_km").alias("mean_depth_km"),
        F.sum(F.pow(10.0, 1.5 * col("mag") + 4.8)).alias("energy_joules"),
    )


def find_busiest_cells(
    versions: DataFrame, min_share: float = 0.0015, cells_per_degree: int = 4
) -> DataFrame:
    """Return the grid cells that contain at least `min_share` of all rows with valid coordinates.

    The grid has a fixed number of cells, so each task's partial counts are bounded in size and mergeable, like
    a frequency sketch. No sketch is needed, and `approx_rows` is exact despite its name.
    """
    cell_x, cell_y = (
        floor(col(name) * cells_per_degree).cast("int")
        for name in ("longitude", "latitude")
    )
    geolocated_versions = versions.filter(has_valid_coordinates())
    cell_counts = geolocated_versions.groupBy(
        cell_x.alias("cell_x"), cell_y.alias("cell_y")
    ).agg(count("*").alias("approx_rows"))
    counts_with_total = cell_counts.withColumn(
        "n_total", cell_counts.agg(F.sum("approx_rows")).scalar()
    )
    return counts_with_total.filter(col("approx_rows") >= min_share * col("n_total"))
