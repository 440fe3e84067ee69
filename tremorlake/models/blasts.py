"""Classification of quarry blasts versus earthquakes. Blasts are shallow and small, and occur in local working hours."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod

from tremorlake.functions.times import HOUR_MS
from tremorlake.functions.values import finite_or_null

FEATURE_COLUMNS = (
    "time",
    "longitude",
    "latitude",
    "depth_km",
    "mag",
    "nst",
    "gap",
    "rms",
)

# Lower than any valid value, so that a tree can split missing values into a separate branch.
_MISSING_SENTINEL = -1000.0


def train_blast_classifier(
    events: DataFrame, path: str, seed: int = 7
) -> RandomForestClassificationModel:
    """Train a random forest on `FEATURE_COLUMNS` with the boolean label `is_blast`, and save the model to `path`."""
    labelled = events.select(
        *FEATURE_COLUMNS, col("is_blast").cast("double").alias("label")
    )
    # One example per class with null features acts as a prior, keeping the model defined when a class has no events.
    prior = events.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    training_data = labelled.unionByName(prior, allowMissingColumns=True).select(
        "label", _features()
    )
    RandomForestClassifier(
        numTrees=16, maxDepth=6, featureSubsetStrategy="0.6", seed=seed
    ).fit(training_data).save(path)
    # Reload because a newly fitted model references its session, which is not serializable once it has observed metrics.
    return RandomForestClassificationModel.load(path)


def score_blasts(
    events: DataFrame, model: RandomForestClassificationModel
) -> DataFrame:
    """Add `score`, the probability that an event is a blast."""
    scored = model.transform(events.select("*", _features()))
    return scored.select(
        *events.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _features() -> Column:
    solar_hour = pmod(col("time") / HOUR_MS + col("longitude") / 15, lit(24))
    values = [
        F.abs(solar_hour - 12.5),
        *(col(name).cast("double") for name in FEATURE_COLUMNS if name != "time"),
    ]
    return array_to_vector(
        array(*[coalesce(finite_or_null(v), lit(_MISSING_SENTINEL)) for v in values])
    ).alias("features")
