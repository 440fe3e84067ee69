"""Cluster events into seismic zones with spherical k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    count,
    degrees,
    floor,
    get,
    hypot,
    lit,
    sqrt,
    var_pop,
)

from tremorlake.functions.geo import unit_vector
from tremorlake.scratch import staged

# Grid cell size as a fraction of the events' spatial standard deviation: about 25 km for a worldwide feed.
_CELL_SIZE_FRACTION = 1 / 256
_MIN_CELL_SIZE = 1e-9


def train_zone_model(
    events: DataFrame, max_zones: int = 40, seed: int = 7
) -> KMeansModel | None:
    """Fit zone centroids to events with coordinates. Return None if there are no events.

    Events are pre-aggregated into weighted grid cells, so the cost per iteration does not grow with the feed.
    """
    axes = unit_vector()
    spatial_stddev = events.agg(sqrt(sum(var_pop(axis) for axis in axes))).first()[0]
    if spatial_stddev is None:
        return None
    cell_size = max(spatial_stddev * _CELL_SIZE_FRACTION, _MIN_CELL_SIZE)
    cells = events.groupBy(
        array(*[floor(axis / cell_size) for axis in axes]).alias("cell")
    ).agg(_feature_vector(*map(avg, axes)), count("*").cast("double").alias("weight"))
    kmeans = KMeans(
        k=max_zones,
        distanceMeasure="cosine",
        weightCol="weight",
        maxIter=40,
        tol=cell_size**2,
        seed=seed,
    )
    with staged(cells.sortWithinPartitions("cell").drop("cell")) as training_data:
        return kmeans.fit(training_data)


def assign_zones(events: DataFrame, model: KMeansModel | None) -> DataFrame:
    """Add the nearest centroid's `zone_no`, `centre_lon` and `centre_lat`. All are null if `model` is None."""
    if model is None:
        predictions, centroids = (
            events.withColumn("prediction", lit(None).cast("int")),
            [],
        )
    else:
        predictions = model.transform(
            events.select("*", _feature_vector(*unit_vector()))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    x, y, z = (
        get(lit([c[axis] for c in centroids]).cast("array<double>"), "prediction")
        for axis in range(3)
    )
    return predictions.select(
        *events.columns,
        col("prediction").alias("zone_no"),
        degrees(atan2(y, x)).alias("centre_lon"),
        degrees(atan2(z, hypot(x, y))).alias("centre_lat"),
    )


def _feature_vector(*axes: Column) -> Column:
    return array_to_vector(array(*axes)).alias("features")
