"""Forecasts of event counts per region, used to size upcoming loads.

A region's rate is a constant background plus, after each strong event, aftershocks that decay by the Omori-Utsu law
`K / (t + c) ** p`. Spark aggregates the events to hourly counts, so each region is fitted on at most one row per
hour of history, regardless of event volume.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from tremorlake.functions.times import HOUR_MS
from tremorlake.scratch import materialize
from tremorlake.session import register_module_by_value, shuffle_partitions
from tremorlake.sources.feed import STRONG_MAGNITUDE, meets_min_magnitude

register_module_by_value(__name__)

REGION_KEYS = ["region_lon", "region_lat"]
REGION_DEGREES = 5

# Search grid for the decay exponent `p`, the mean and standard deviation of its prior, and the delay `c` in hours.
_DECAY_EXPONENTS = np.linspace(0.75, 1.95, 13)
_USUAL_EXPONENT, _EXPONENT_SPREAD = 1.1, 0.25
_DELAY_HOURS = 0.1
_EM_STEPS = 60

_FIT_SCHEMA = (
    "region_lon int, region_lat int, n_events bigint, n_main_shocks int, decay_p double, "
    "expected_background double, expected_aftershocks double, fresh_aftershocks double"
)


def region_columns() -> list[Column]:
    """Return the south-west corner of the region containing an event's coordinates."""
    west = (
        pmod(floor(col("longitude") / REGION_DEGREES) * REGION_DEGREES + 180, lit(360))
        - 180
    )
    south = least(
        floor(col("latitude") / REGION_DEGREES) * REGION_DEGREES,
        lit(90 - REGION_DEGREES),
    )
    return [
        corner.cast("int").alias(name)
        for corner, name in zip((west, south), REGION_KEYS, strict=True)
    ]


def estimate_reporting_completeness(
    versions: DataFrame, history_hours: int
) -> np.ndarray:
    """Estimate the fraction of each hour's events published so far, most recent hour first."""
    lags = (
        versions.dropna(subset=["id", "time"])
        .groupBy("id")
        .agg(expr("min(published_at - time) AS lag"))
    )
    # On average, events in the latest hour have had half an hour to be published.
    lag_bucket = least(
        greatest(ceil(col("lag") / HOUR_MS - 0.5), lit(0)), lit(history_hours)
    )
    histogram = dict(lags.groupBy(lag_bucket).count().collect())
    cumulative_counts = 1 + np.cumsum(
        [histogram.get(hour, 0) for hour in range(history_hours + 1)]
    )
    return cumulative_counts[:-1] / cumulative_counts[-1]


def forecast_events(
    events: DataFrame,
    origin: int,
    history_hours: int,
    horizon_hours: int = 24,
    reported: np.ndarray | None = None,
) -> DataFrame:
    """Forecast event counts per region for the `horizon_hours` after `origin`, using the `history_hours` before it.

    The expected count sums background events, aftershocks of known main shocks, and aftershocks of future main shocks.
    Main shocks are too rare to estimate per region, so the last term is allocated in proportion to the background rate.
    `upper_events` approximates the 95th percentile of a Poisson count with that mean.

    Pass the result of `estimate_reporting_completeness` as `reported`, or incomplete recent hours will bias rates low.
    """
    reported = np.ones(history_hours) if reported is None else reported
    offset_hours = (col("time") - origin) / HOUR_MS
    hourly_counts = (
        events.where((offset_hours >= -history_hours) & (offset_hours < 0))
        .groupBy(*region_columns(), floor(offset_hours).alias("hour"))
        .agg(
            count("*").alias("n_events"),
            F.min(when(meets_min_magnitude(STRONG_MAGNITUDE), offset_hours)).alias(
                "main_shock"
            ),
        )
    )

    def fit_group(region: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*region, *_fit_region(counts, reported, horizon_hours))])

    # Set the partition count explicitly, because fitting is CPU-intensive despite the small input size.
    regions = hourly_counts.repartition(
        shuffle_partitions(events.sparkSession), *REGION_KEYS
    ).groupBy(*REGION_KEYS)
    fitted = materialize(regions.applyInPandas(fit_group, _FIT_SCHEMA))
    new_sequence_ratio = (
        fitted.agg(
            try_divide(F.sum("fresh_aftershocks"), F.sum("expected_background"))
        ).first()[0]
        or 0.0
    )
    new_sequences = col("expected_background") * new_sequence_ratio
    expected = col("expected_background") + col("expected_aftershocks") + new_sequences
    return fitted.drop("fresh_aftershocks").withColumns(
        {
            "expected_new_sequences": new_sequences,
            "expected_events": expected,
            "upper_events": ceil(expected + 1.645 * sqrt(expected)),
        }
    )


def _fit_region(
    counts: pd.DataFrame, reported: np.ndarray, horizon_hours: int
) -> tuple:
    """Maximise the Poisson likelihood by expectation-maximisation, vectorized over all decay exponents."""
    observed = counts["n_events"].to_numpy(float)
    ages = -1 - counts["hour"].to_numpy()
    has_shock = counts["main_shock"].notna().to_numpy()
    shock_times = counts["main_shock"].to_numpy()[has_shock]
    n_events = int(observed.sum())
    if len(shock_times) == 0:
        return n_events, 0, None, n_events * horizon_hours / reported.sum(), 0.0, 0.0

    # Axes: exponent, component, hour. Each component (background or main shock) is weighted by its attributed events.
    hour_ends = -np.arange(len(reported))
    exposure = _exposure(shock_times, hour_ends - 1, hour_ends) * reported
    total_exposure = exposure.sum(axis=2, keepdims=True)
    densities = exposure[:, :, ages] / total_exposure
    weights = np.full(total_exposure.shape, 1.0)
    for _ in range(_EM_STEPS):
        rates = (weights * densities).sum(axis=1, keepdims=True)
        # A main shock's hour may contain a swarm in excess of the decay law, which is not predictive of later hours.
        rates = np.where(has_shock, np.maximum(rates, observed), rates)
        weights = weights * (densities * observed / rates).sum(axis=2, keepdims=True)

    swarm_counts = (
        np.maximum(observed - (weights * densities).sum(axis=1), 0) @ has_shock
    )
    log_likelihood = (
        np.log(rates[:, 0]) @ observed - weights.sum(axis=(1, 2)) - swarm_counts
    )
    best_index = np.argmax(
        log_likelihood
        - ((_DECAY_EXPONENTS - _USUAL_EXPONENT) / _EXPONENT_SPREAD) ** 2 / 2
    )
    amplitudes = (weights / total_exposure)[best_index, :, 0]
    expected_counts = (
        amplitudes
        * _exposure(shock_times, np.array([0]), np.array([horizon_hours]))[
            best_index, :, 0
        ]
    )
    # Assume future main shocks match the observed frequency and productivity, and occur uniformly over the horizon.
    new_shock_exposure = _exposure(
        np.arange(horizon_hours) + 0.5, np.array([0]), np.array([horizon_hours])
    )[best_index, 1:].sum()
    estimates = (
        _DECAY_EXPONENTS[best_index],
        expected_counts[0],
        expected_counts[1:].sum(),
        new_shock_exposure * amplitudes[1:].sum() / reported.sum(),
    )
    return n_events, len(shock_times), *map(float, estimates)


def _exposure(
    shock_times: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Integrate the unscaled background and per-shock rates over the given intervals, for each decay exponent."""
    power = 1 - _DECAY_EXPONENTS[:, None, None]
    elapsed_at_start, elapsed_at_end = (
        np.maximum(edges - shock_times[:, None], 0) + _DELAY_HOURS
        for edges in (starts, ends)
    )
    background = np.broadcast_to(ends - starts, (len(_DECAY_EXPONENTS), 1, len(starts)))
    return np.concatenate(
        [background, (elapsed_at_end**power - elapsed_at_start**power) / power], axis=1
    )
