"""Similarity search and clustering of electricity meters by daily load shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from wattloom.analytics.demand import get_power_samples
from wattloom.functions.times import hour_of_day
from wattloom.operators.neighbours import nearest_neighbours
from wattloom.sensors import POINT_KEY, TIME_COL
from wattloom.session import run_concurrently, materialize

_HOURS_PER_DAY = 24


def compute_load_shapes(gems: DataFrame) -> DataFrame:
    """Return each meter's ``shape``: its mean power per hour of day, scaled to a maximum absolute value of 1.

    Meters with no data for some hour of the day, or with zero load in every hour, are excluded.
    """
    hourly_df = (
        get_power_samples(gems)
        .groupBy(*POINT_KEY, hour_of_day(TIME_COL).alias("hour"))
        .agg(avg("value").alias("mean"))
    )
    profiles_df = hourly_df.groupBy(*POINT_KEY).agg(
        sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"),
        F.max(F.abs("mean")).alias("scale"),
    )
    valid_df = profiles_df.filter(
        (size("means") == _HOURS_PER_DAY) & (col("scale") > 0)
    )
    return valid_df.select(
        *POINT_KEY,
        transform("means", lambda mean: mean / col("scale") + 0.0).alias("shape"),
    )


def find_similar_meters(gems: DataFrame, peers: int = 5) -> DataFrame:
    """Return each meter's nearest neighbours by load shape."""
    shapes_df = materialize(compute_load_shapes(gems), "shapes")
    neighbours_df = nearest_neighbours(
        shapes_df.select(struct(*POINT_KEY).alias("id"), col("shape").alias("vector")),
        peers,
    )
    peer_building, peer_point = (col("peer")[name] for name in POINT_KEY)
    return neighbours_df.select(
        "id.*",
        "place",
        peer_building.alias("peer_building_id"),
        peer_point.alias("peer_point_id"),
        "distance",
    )


def cluster_load_shapes(
    gems: DataFrame, clusters: int = 5, starts: int = 4
) -> DataFrame:
    """Cluster meters by load shape using k-means, keeping the best of ``starts`` random initialisations."""
    shapes_df = materialize(compute_load_shapes(gems), "shapes")
    clusters = shapes_df.select("shape").distinct().limit(clusters).count()
    if clusters < 2:
        return shapes_df.select(
            *POINT_KEY, lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    features_df = shapes_df.withColumn("features", array_to_vector("shape"))

    def fit_kmeans(seed: int) -> KMeansModel:
        # Each initialisation step finds at least one new centroid, even when there are very few shapes.
        kmeans = KMeans(
            k=clusters,
            seed=seed,
            initSteps=clusters - 1,
            maxIter=100,
            tol=1e-5,
            predictionCol="found",
        )
        return kmeans.fit(features_df)

    best_model = min(
        run_concurrently(shapes_df.sparkSession, fit_kmeans, range(starts)),
        key=lambda model: model.summary.trainingCost,
    )
    predictions_df = best_model.transform(features_df)

    # One row per non-empty cluster. Empty clusters are dropped so that the renumbered IDs are contiguous.
    shape = col("shape")
    centroids_df = predictions_df.groupBy("found").agg(
        array(*(avg(shape[hour]) for hour in range(_HOURS_PER_DAY))).alias("mean")
    )
    centroids = dict(centroids_df.collect())
    labels = lit(sorted(centroids))
    cluster_id = (array_position(labels, col("found")) - 1).cast("int")
    centroid = get(lit([centroids[label] for label in sorted(centroids)]), cluster_id)
    squared_diffs = zip_with(
        shape, centroid, lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return predictions_df.select(
        *POINT_KEY, cluster_id.alias("cluster"), distance.alias("distance")
    )
