"""Predefined model jobs. Those with ground truth train on earlier events and predict on a later holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tremorlake.functions.geo import has_valid_coordinates
from tremorlake.functions.times import DAY_MS, instant
from tremorlake.inputs import read_versions
from tremorlake.models import blasts, forecast, revisions, zones
from tremorlake.scratch import materialize
from tremorlake.sources.feed import current_events, meets_min_magnitude
from tremorlake.sources.request import TimeWindow
from tremorlake.tables.lake import Lake

TRAINING_END = instant("2024-01-03")


def blast_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the blast classifier, then score the events after the training period."""
    is_labelled = col("time").isNotNull() & col("event_type").isin(
        "earthquake", "quarry blast"
    )
    versions = read_versions(spark, data_dir).withColumn(
        "is_blast", col("event_type") == "quarry blast"
    )
    events = materialize(
        current_events(versions, [*blasts.FEATURE_COLUMNS, "is_blast"], is_labelled)
    )
    path = Lake.in_scratch(spark).path("models", "blast_classifier")
    model = blasts.train_blast_classifier(
        events.filter(col("time") < TRAINING_END), path
    )
    return blasts.score_blasts(
        events.filter(col("time") >= TRAINING_END), model
    ).select("id", "is_blast", "score")


def magnitude_revision_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the revision model, then predict final magnitudes for events first published after the cutoff."""
    events = materialize(
        revisions.select_reviewed_events(read_versions(spark, data_dir))
    )
    path = Lake.in_scratch(spark).path("models", "magnitude_revision")
    model = revisions.train_revision_model(
        events.filter(col("published_at") < TRAINING_END), path
    )
    predictions = revisions.predict_magnitudes(
        events.filter(col("published_at") >= TRAINING_END), model
    )
    return predictions.select("id", "first_mag", "final_mag", "predicted_mag")


def epicenter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster epicenters into up to 40 seismic zones, and assign each event with valid coordinates to the nearest."""
    events = materialize(
        current_events(
            read_versions(spark, data_dir),
            ["longitude", "latitude"],
            has_valid_coordinates(),
        )
    )
    return zones.assign_zones(events, zones.train_zone_model(events)).drop(
        "longitude", "latitude"
    )


def aftershock_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's event count for 5 January from data published earlier, and join the observed counts."""
    origin = instant("2024-01-05")
    versions = read_versions(spark, data_dir)
    columns = ["time", "mag", "longitude", "latitude"]
    event_filter = meets_min_magnitude() & has_valid_coordinates()
    published = versions.filter(col("published_at") < origin)
    history_hours = 9 * 24
    completeness = forecast.estimate_reporting_completeness(
        published.filter(event_filter), history_hours
    )
    training_events = current_events(published, columns, event_filter)
    expected = forecast.forecast_events(
        training_events, origin, history_hours, reported=completeness
    )

    actual_events = current_events(
        versions,
        columns,
        event_filter & TimeWindow(origin, origin + DAY_MS - 1).holds("time"),
    )
    observed = actual_events.groupBy(*forecast.region_columns()).agg(
        count("*").alias("observed_events")
    )
    regions = expected.join(observed, forecast.REGION_KEYS, "full")
    return regions.fillna(0, [name for name in regions.columns if name != "decay_p"])
