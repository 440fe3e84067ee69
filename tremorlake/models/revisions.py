"""Predicting an event's reviewed magnitude from its first automatic report.

The model is a ridge regression of the correction on the magnitude scale, the catalog and the station coverage.
It is fitted by the normal equations, in one pass over the examples.
"""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    when,
)

from tremorlake.functions.values import finite_or_null
from tremorlake.sources.feed import VERSION_ORDER

CATEGORICAL_FEATURES = ("mag_type", "catalog_name")
# The measurements that the model uses, with the range to which each is clipped.
NUMERIC_FEATURE_BOUNDS = {
    "first_mag": (-2, 10),
    "nst": (0, 100),
    "gap": (0, 360),
    "rms": (0, 3),
    "depth_km": (-5, 700),
}

_HASH_BUCKETS = 256


def select_reviewed_events(versions: DataFrame) -> DataFrame:
    """The events that began as automatic and are now reviewed: their first report, and `final_mag`."""
    reports = versions.dropna(subset=["id", "updated"]).withColumn(
        "first_mag", finite_or_null("mag")
    )
    first = when(
        col("status") == "automatic",
        struct("published_at", *CATEGORICAL_FEATURES, *NUMERIC_FEATURE_BOUNDS),
    )
    last = when(col("status") == "reviewed", finite_or_null("mag"))
    order = struct(*VERSION_ORDER)
    events = reports.groupBy("id").agg(
        min_by(first, order).alias("first"), max_by(last, order).alias("final_mag")
    )
    return events.select("id", "first.*", "final_mag").dropna(
        subset=["first_mag", "final_mag"]
    )


def train_revision_model(events: DataFrame, path: str) -> LinearRegressionModel:
    """Learn the correction from `reviewed_events`, and save the model at `path`."""
    labelled = events.select(
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURE_BOUNDS,
        (col("final_mag") - col("first_mag")).alias("label")
    )
    # One blank example without a correction acts as a prior: with no events, magnitudes stay as they are.
    prior = events.sparkSession.range(1, numPartitions=1).select(
        lit(0.0).alias("label")
    )
    examples = _with_features(labelled.unionByName(prior, allowMissingColumns=True))
    # A few first reports are off by whole magnitudes; clipping keeps them from steering the fit.
    examples = examples.withColumn("label", _clip(col("label"), -1, 1))
    model = LinearRegression(solver="normal", regParam=0.005).fit(examples)
    model.save(path)
    return model


def predict_magnitudes(events: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add `predicted_mag` to first reports."""
    predicted = (col("first_mag") + col("prediction")).alias("predicted_mag")
    return model.transform(_with_features(events)).select(*events.columns, predicted)


def _clip(value: Column, low: float, high: float) -> Column:
    return (
        when(value < low, low).when(value > high, high).otherwise(value).cast("double")
    )


def _with_features(events: DataFrame) -> DataFrame:
    values = [
        _clip(finite_or_null(name), *limits)
        for name, limits in NUMERIC_FEATURE_BOUNDS.items()
    ]
    values.append(1 / sqrt(1 + _clip(col("nst"), *NUMERIC_FEATURE_BOUNDS["nst"])))
    numbers = [
        part
        for value in values
        for part in (coalesce(value, lit(0.0)), value.isNull().cast("double"))
    ]
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS,
        inputCols=list(CATEGORICAL_FEATURES),
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=["numbers", "categories"], outputCol="features"
    )
    measured = events.withColumn("numbers", array_to_vector(array(*numbers)))
    # With the size declared, the assembler need not run a job to find it out.
    measured = measured.withMetadata(
        "numbers", {"ml_attr": {"num_attrs": len(numbers)}}
    )
    return assembler.transform(hasher.transform(measured))
