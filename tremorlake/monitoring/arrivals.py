"""Event arrival lag and volume metrics, used to tune the lookback and overlap windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tremorlake.functions.times import HOUR_MS, format_date_column, floor_to
from tremorlake.sources.feed import VERSION_ORDER

BASELINE_HOURS = 24

# 2**14 registers: about 0.8% standard error in at most 16 kB per sketch.
_SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def count_missed_by_overlap(
    versions: DataFrame, overlaps: Sequence[int] = (1, 6, 24, 72)
) -> DataFrame:
    """Count events first published or revised after the overlap window, per catalog and overlap in hours."""
    latest_version = max_by(
        struct("catalog_name", "time", "published_at"), struct(*VERSION_ORDER)
    )
    events = (
        versions.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            latest_version.alias("current"),
            F.min("published_at").alias("first_published_at"),
        )
        .select("current.*", "first_published_at")
        .filter(col("time").isNotNull())
    )
    cutoff = col("time") + col("overlap_hours").cast("bigint") * HOUR_MS
    first_version_late = col("first_published_at") > cutoff
    latest_version_late = col("published_at") > cutoff
    return (
        events.withColumn("overlap_hours", explode(lit(list(overlaps))))
        .groupBy("catalog_name", "overlap_hours")
        .agg(
            count("*").alias("n_events"),
            count_if(first_version_late).alias("n_late"),
            count_if(latest_version_late & ~first_version_late).alias("n_revised_late"),
        )
        .withColumn(
            "missed_share", (col("n_late") + col("n_revised_late")) / col("n_events")
        )
    )


def estimate_lag_quantiles(
    versions: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate per-catalog percentiles of the lag between event time and each version's publication."""
    lag = col("published_at") - col("time")
    estimates = percentile_approx(
        lag, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        versions.filter(col("time").isNotNull())
        .groupBy("catalog_name")
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("lags"),
        )
        .select("catalog_name", "n_rows", explode("lags").alias("pct", "lag_ms"))
        .select("catalog_name", "pct", "n_rows", "lag_ms")
    )


def detect_volume_anomalies(
    events: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Count events per catalog for every hour in a range and flag anomalous hours as `silent` or `burst`.

    The baseline is the median of the previous 24 hourly counts, so one burst does not mask the next.
    """
    baseline_start = first_hour - BASELINE_HOURS * HOUR_MS
    hour = floor_to("time", HOUR_MS)
    # Group out-of-range events under a null hour so their catalog still appears in the output.
    counts = (
        events.filter(col("catalog_name").isNotNull())
        .groupBy(
            "catalog_name",
            when(hour.between(baseline_start, last_hour), hour).alias("hour_start"),
        )
        .agg(count("*").alias("n_events"))
    )
    all_hours = sequence(
        lit(baseline_start).cast("bigint"), lit(last_hour), lit(HOUR_MS)
    )
    zero_counts = transform(
        all_hours,
        lambda start: struct(start.alias("hour_start"), lit(0).alias("n_events")),
    )
    hourly_counts = (
        counts.groupBy("catalog_name")
        .agg(collect_list(struct("hour_start", "n_events")).alias("hours"))
        .select("catalog_name", inline(concat("hours", zero_counts)))
        .filter(col("hour_start").isNotNull())
        .groupBy("catalog_name", "hour_start")
        .agg(F.sum("n_events").alias("n_events"))
    )
    baseline_window = (
        Window.partitionBy("catalog_name")
        .orderBy("hour_start")
        .rowsBetween(-BASELINE_HOURS, -1)
    )
    median_index = BASELINE_HOURS // 2
    n_events = col("n_events")
    baseline = col("baseline")
    is_silent = (n_events == 0) & (baseline >= 2)
    is_burst = (n_events >= 10) & (n_events > 5 * baseline)
    return (
        hourly_counts.withColumn(
            "baseline", sort_array(collect_list(n_events).over(baseline_window))
        )
        .filter(col("hour_start") >= first_hour)
        .withColumn(
            "baseline",
            (get(baseline, median_index - 1) + get(baseline, median_index)) / 2,
        )
        .withColumn("anomaly", when(is_silent, "silent").when(is_burst, "burst"))
    )


def daily_id_sketches(versions: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of event ids per catalog and UTC publication day."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), _SKETCH_PRECISION)
    return (
        versions.filter(col("id").isNotNull() & col("catalog_name").isNotNull())
        .groupBy(
            "catalog_name", format_date_column("published_at").alias("publish_day")
        )
        .agg(count("*").alias("n_rows"), sketch.alias("id_sketch"))
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct events per catalog and day, per catalog, per day and overall."""
    aggregations = (
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("id_sketch")).alias("approx_events"),
    )
    group_cols = ["catalog_name", "publish_day"]
    subtotals = sketches.groupingSets(
        [group_cols, ["catalog_name"], ["publish_day"]], *group_cols
    ).agg(*aggregations)
    return subtotals.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)
