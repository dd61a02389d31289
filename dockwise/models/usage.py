"""Cluster stations by weekday usage, e.g. residential stations that empty in the morning."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from dockwise.config import LOCAL_ZONE
from dockwise.functions import clock
from dockwise.models.linear import MAX_ITERATIONS, warn_if_not_converged
from dockwise.runtime import reliable_checkpoint

_HOURS_PER_DAY = 24


def weekday_profiles(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return mean weekday occupancy by local hour, for stations with readings in all 24 hours."""
    occupancy = col("available_bikes") / col("capacity")
    hourly = (
        readings.where((col("capacity") > 0) & ~clock.is_weekend("snapshot_at", zone))
        .groupBy("station_id", clock.hour_of_day("snapshot_at", zone).alias("hour"))
        .agg(count("*").alias("readings"), avg(occupancy).alias("filled"))
    )
    # collect_list is bounded here: each station has at most 24 rows.
    by_hour = sort_array(collect_list(struct("hour", "filled")))
    return (
        hourly.groupBy("station_id")
        .agg(F.sum("readings").alias("readings"), by_hour["filled"].alias("profile"))
        .where(array_size("profile") == _HOURS_PER_DAY)
    )


def cluster_usage_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each station's k-means cluster and its Euclidean distance from the centroid."""
    features_df = reliable_checkpoint(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    if num_clusters == 1 or features_df.isEmpty():
        clustered = reliable_checkpoint(features_df.withColumn("usage_type", lit(0)))
    else:
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            predictionCol="usage_type",
        )
        model = k_means.fit(features_df)
        warn_if_not_converged(model, model.summary.numIter)
        clustered = model.transform(features_df)

    mean = vector_to_array(Summarizer.mean(col("features")))
    centroids = clustered.groupBy("usage_type").agg(mean.alias("centre"))
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most `num_clusters` centroids.
    return clustered.join(broadcast(centroids), "usage_type").select(
        "station_id", "readings", "usage_type", distance.alias("distance")
    )
