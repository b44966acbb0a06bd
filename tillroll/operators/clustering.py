"""K-means clustering on an array column."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def fit_k_means(points: DataFrame, column: str, **params: float) -> KMeansModel | None:
    """Fit ``KMeans(**params)``, or return None if there are no points."""
    if points.isEmpty():
        return None
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(solver="row", **params)
    return k_means.fit(points.select(array_to_vector(column).alias("features")))


def with_cluster(
    points: DataFrame, column: str, model: KMeansModel | None
) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid, or 0 for all points if ``model`` is None."""
    if model is None:
        return points.withColumn("cluster_no", lit(0))
    predictions = model.transform(
        points.withColumn("features", array_to_vector(column))
    )
    return predictions.select(*points.columns, col("prediction").alias("cluster_no"))
