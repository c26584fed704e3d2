"""Group readers by their interests."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_readers(interests: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """Cluster 0 to k-1 of each reader by k-means over ``weights``; equal weights always share a cluster.

    ``interests`` is read once per pass, so it should be a stored table.  An empty
    table has no clusters and gives no rows.
    """
    points = interests.select("user_id", array_to_vector("weights").alias("features"))
    if points.isEmpty():
        return interests.select("user_id", F.lit(0).alias("cluster"))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-5, predictionCol="cluster").fit(points)
    return model.transform(points).select("user_id", F.col("cluster").cast("int").alias("cluster"))
