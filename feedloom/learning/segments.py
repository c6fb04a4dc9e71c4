"""Behavioral customer segmentation using k-means on recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.runtime import materialize

RFM_FEATURES = {
    "log_recency": "recency_days",
    "log_frequency": "n_transactions",
    "log_spend": "spend",
}

Point = tuple[float, ...]


def segment_customers(
    rfm: DataFrame, currency: str = "USD", n_clusters: int = 5
) -> DataFrame:
    """Assign customers with a dated purchase in `currency` to non-empty clusters.

    Clusters are numbered from 1 in ascending order of spend. `distance` is measured to the assigned cluster's mean.
    If there are fewer distinct points than `n_clusters`, each point forms its own cluster.
    """
    points = materialize(
        rfm.where((F.col("currency") == currency) & F.isnotnull("recency_days")).select(
            "client_source",
            "customer_key",
            *(F.log1p(source).alias(name) for name, source in RFM_FEATURES.items())
        )
    )
    centroids = _fit_centroids(points, n_clusters)
    if not centroids:
        return points.selectExpr(
            "*", "CAST(NULL AS int) AS cluster_id", "CAST(NULL AS double) AS distance"
        )
    target_count, means = len(centroids), _compute_cluster_means(points, centroids)
    while len(means) < target_count:
        centroids = [centroids[index] for index in means]
        centroids.append(
            tuple(
                points.orderBy(_nearest_centroid(centroids)["distance"].desc())
                .select(*RFM_FEATURES)
                .first()
            )
        )
        means = _compute_cluster_means(points, centroids)

    by_spend = sorted(means, key=lambda index: means[index][-1])
    results = (
        F.struct(
            F.lit(by_spend.index(index) + 1).alias("cluster_id"),
            _distance_to_centroid(means[index]).alias("distance"),
        )
        for index in range(target_count)
    )
    assigned = points.withColumn(
        "result", F.get(F.array(*results), _nearest_centroid(centroids)["number"])
    )
    return assigned.select(*points.columns, "result.*")


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[Point]:
    """Return `n_clusters` centroids, or one per distinct point if there are fewer. Some clusters may be empty."""
    distinct_points = points.select(*RFM_FEATURES).distinct().take(n_clusters + 1)
    if len(distinct_points) <= n_clusters:
        return sorted(map(tuple, distinct_points))
    vectors = points.select(array_to_vector(F.array(*RFM_FEATURES)).alias("features"))
    model = KMeans(k=n_clusters, seed=1, maxIter=50, tol=5e-3).fit(vectors)
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    return centroids + centroids[:1] * (n_clusters - len(centroids))


def _compute_cluster_means(
    points: DataFrame, centroids: list[Point]
) -> dict[int, Point]:
    means = points.groupBy(_nearest_centroid(centroids)["number"]).avg(*RFM_FEATURES)
    return {index: tuple(mean) for index, *mean in sorted(means.collect())}


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = (
        F.struct(
            _distance_to_centroid(centroid).alias("distance"),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _distance_to_centroid(centroid: Point) -> Column:
    return F.sqrt(
        sum((F.col(name) - value) ** 2 for name, value in zip(RFM_FEATURES, centroid))
    )
