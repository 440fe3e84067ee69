import math

import numpy as np
import pytest

from tests.builders import NAN, create_df
from tests.comparing import collect_rows, collect_values
from tremorlake.functions.geo import has_valid_coordinates
from tremorlake.functions.times import HOUR_MS
from tremorlake.inputs import read_versions
from tremorlake.models import blasts, forecast, queries, revisions, zones
from tremorlake.session import create_local_dataframe
from tremorlake.sources.feed import current_events

REPORT_SCHEMA = (
    "time bigint, longitude double, latitude double, depth_km double, mag double, nst bigint, gap double, rms double, "
    "mag_type string, catalog_name string, first_mag double, final_mag double, is_blast boolean"
)
EDGE_CASE_REPORTS = [
    {"first_mag": 3.0},
    {
        "first_mag": 3.0,
        "rms": NAN,
        "gap": math.inf,
        "nst": -5,
        "longitude": math.inf,
        "time": 1,
    },
]


def to_unit_vectors(longitude, latitude):
    longitude = np.radians(longitude)
    latitude = np.radians(latitude)
    cos_lat = np.cos(latitude)
    return np.column_stack(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)]
    )


def test_blast_classifier_meets_auc_threshold_on_holdout(spark, data_dir):
    scored_pdf = queries.blast_classifier(spark, data_dir).toPandas()
    n_blasts = scored_pdf.is_blast.sum()
    n_quakes = (~scored_pdf.is_blast).sum()
    rank_sum = scored_pdf.score.rank()[scored_pdf.is_blast].sum()
    roc_auc = (rank_sum - n_blasts * (n_blasts + 1) / 2) / (n_blasts * n_quakes)
    assert scored_pdf.id.is_unique and scored_pdf.score.between(0, 1).all()
    assert roc_auc >= 0.9


def test_revision_model_outperforms_first_report_baseline_on_holdout(spark, data_dir):
    predictions_pdf = queries.magnitude_revision_model(spark, data_dir).toPandas()
    assert (
        predictions_pdf.id.is_unique
        and np.isfinite(predictions_pdf.predicted_mag).all()
    )
    mae = (
        predictions_pdf[["predicted_mag", "first_mag"]]
        .sub(predictions_pdf.final_mag, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_mag <= 0.75 * mae.first_mag


def test_models_trained_on_empty_data_handle_edge_case_inputs(spark, tmp_path):
    empty_df = create_df(spark, REPORT_SCHEMA, [])
    edge_case_df = create_df(spark, REPORT_SCHEMA, EDGE_CASE_REPORTS)
    classifier = blasts.train_blast_classifier(empty_df, str(tmp_path / "blasts"))
    assert all(
        0 <= score <= 1
        for score in collect_values(
            blasts.score_blasts(edge_case_df, classifier), "score"
        )
    )
    regressor = revisions.train_revision_model(empty_df, str(tmp_path / "revisions"))
    assert collect_values(
        revisions.predict_magnitudes(edge_case_df, regressor), "predicted_mag"
    ) == [3.0, 3.0]


def test_zone_clustering_converges_with_low_cost_and_assigns_nearest_centroid(
    spark, data_dir
):
    events_df = current_events(
        read_versions(spark, data_dir),
        ["longitude", "latitude"],
        has_valid_coordinates(),
    )
    clustered_pdf = (
        queries.epicenter_clusters(spark, data_dir)
        .join(events_df, "id", "full")
        .toPandas()
    )
    points = to_unit_vectors(clustered_pdf.longitude, clustered_pdf.latitude)
    assigned_centroids = to_unit_vectors(
        clustered_pdf.centre_lon, clustered_pdf.centre_lat
    )
    distances = np.linalg.norm(points - assigned_centroids, axis=1)

    def compute_min_cost(cluster_points):
        return 2 * (len(cluster_points) - np.linalg.norm(cluster_points.sum(axis=0)))

    assert clustered_pdf.zone_no.between(0, 39).all()
    assert all(
        (distances <= np.linalg.norm(points - centroid, axis=1) + 1e-6).all()
        for centroid in np.unique(assigned_centroids, axis=0)
    )
    assert (distances**2).sum() <= 0.05 * compute_min_cost(points)
    assert (
        sum(
            compute_min_cost(points[clustered_pdf.zone_no == zone])
            for zone in set(clustered_pdf.zone_no)
        )
        >= 0.99 * (distances**2).sum()
    )


@pytest.mark.parametrize(
    "positions", [[], [(10.0, 20.0)] * 3], ids=["no events", "one place"]
)
def test_zone_clustering_handles_fewer_distinct_points_than_clusters(spark, positions):
    events_df = create_local_dataframe(
        spark, positions, "longitude double, latitude double"
    )
    centroids = collect_rows(
        zones.assign_zones(events_df, zones.train_zone_model(events_df)),
        "centre_lon",
        "centre_lat",
    )
    assert centroids == [pytest.approx(position) for position in positions]


def test_zone_can_span_antimeridian(spark):
    events_df = create_local_dataframe(
        spark,
        [(179.0, 0.0), (-179.0, 0.0), (0.0, 0.0)],
        "longitude double, latitude double",
    )
    centroid_lons = collect_values(
        zones.assign_zones(events_df, zones.train_zone_model(events_df, max_zones=2)),
        "centre_lon",
    )
    assert sorted(map(abs, centroid_lons)) == pytest.approx([0, 180, 180])


def test_forecast_recovers_known_background_rate_and_decay_exponent(spark):
    rng = np.random.default_rng(3)
    mainshock_hour = -20.0
    decay_exponent = 1.25
    delays = 0.1 * (rng.uniform(size=6000) ** (1 / (1 - decay_exponent)) - 1)
    event_hours = np.concatenate(
        [rng.uniform(-200, 24, 2240), mainshock_hour + delays[delays < 44]]
    )
    rows = [(int(hour * HOUR_MS), 3.0, 180.0, 90.0) for hour in event_hours] + [
        (int(mainshock_hour * HOUR_MS), 6.0, 180.0, 90.0)
    ]
    rows.append((-1, 3.0, 0.0, 0.0))
    events_df = create_local_dataframe(
        spark, rows, "time bigint, mag double, longitude double, latitude double"
    )
    active_region, quiet_region = (
        forecast.forecast_events(events_df, origin=0, history_hours=200)
        .orderBy("region_lon")
        .collect()
    )
    assert (
        active_region.region_lon,
        active_region.region_lat,
        active_region.n_main_shocks,
    ) == (-180, 85, 1)
    assert active_region.decay_p == pytest.approx(decay_exponent, abs=0.06)
    assert active_region.expected_background == pytest.approx(240, rel=0.1)
    assert (
        active_region.expected_events - active_region.expected_new_sequences
        == pytest.approx((event_hours >= 0).sum(), rel=0.15)
    )
    # Expect one such aftershock sequence per 200 hours, starting at any time in the forecast day.
    assert active_region.expected_new_sequences == pytest.approx(
        np.maximum(24 - delays, 0).sum() / 200, rel=0.15
    )
    assert (quiet_region.decay_p, quiet_region.expected_background) == (
        None,
        pytest.approx(24 / 200),
    )


def test_forecast_outperforms_daily_mean_baseline_on_holdout(spark, data_dir):
    regions_pdf = queries.aftershock_rate_forecast(spark, data_dir).toPandas()
    total_abs_error = (
        (regions_pdf.expected_events - regions_pdf.observed_events).abs().sum()
    )
    assert (
        total_abs_error
        < (regions_pdf.n_events / 9 - regions_pdf.observed_events).abs().sum()
    )
    assert regions_pdf.expected_events.sum() == pytest.approx(
        regions_pdf.observed_events.sum(), rel=0.25
    )
