"""Unsupervised visitor segmentation using k-means on log-transformed view volume and rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    log,
)

from shopstream.operators.detection import activity_stats
from shopstream.scratch import materialize

FEATURES = ("view_count", "active_seconds", "peak_views")

# Approximate average number of training rows per distinct feature vector.
_ROWS_PER_POINT = 20


def cluster_ips(views: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return `FEATURES` and a `cluster_id` below `num_clusters` for each IP that has timestamped views.

    Most IPs share their feature vector with many others, so the model trains on weighted vectors instead of IPs.
    Centroid initialization ignores weights, so frequent vectors are split across several rows.
    """
    ip_stats = materialize(activity_stats(views))
    points = materialize(ip_stats.groupBy(*FEATURES).count())
    point_count, ip_count = points.agg(count("*"), F.sum("count")).first()
    if point_count == 0:
        return ip_stats.withColumn("cluster_id", lit(0))

    repeat_count = ceil(col("count") / ip_count * (_ROWS_PER_POINT * point_count))
    weighted_points = points.withColumn(
        "weight",
        explode(array_repeat(col("count") / repeat_count, repeat_count.cast("int"))),
    )
    features = array_to_vector(array(*(log(name) for name in FEATURES)))
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_id",
        solver="row",
        maxIter=100,
        seed=7,
    )
    model = kmeans.fit(weighted_points.withColumn("features", features))
    return model.transform(ip_stats.withColumn("features", features)).drop("features")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's IP count and its centroid in log space."""
    means = (avg(log(name)).alias(f"mean_log_{name}") for name in FEATURES)
    return clustered.groupBy("cluster_id").agg(count("*").alias("ip_count"), *means)
