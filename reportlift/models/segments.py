"""Cluster similar sites into segments, for planning tests whose arms run on comparable traffic."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit, log, stddev_pop

from reportlift.scratch import materialize
from reportlift.session import run_concurrently

_FEATURES = ("mean_imps", "ctr", "ecpm")


def site_profiles(df: DataFrame) -> DataFrame:
    """Compute mean impressions, CTR and eCPM for each site that has clicks and revenue."""
    valid_rows = df.filter(
        "imps > 0 AND site IS NOT NULL AND clicks IS NOT NULL AND revenue IS NOT NULL"
    )
    sites = valid_rows.groupBy("site").agg(
        expr("avg(imps) AS mean_imps"),
        expr("100 * sum(double(clicks)) / sum(double(imps)) AS ctr"),
        expr("1000 * sum(revenue) / sum(double(imps)) AS ecpm"),
    )
    return sites.filter("ctr > 0 AND ecpm > 0")


def cluster_sites(df: DataFrame, n_clusters: int = 5, n_init: int = 6) -> DataFrame:
    """Add a ``cluster`` to each site's profile, using k-means on standardized log-transformed features.

    K-means can converge to a poor local optimum, so the lowest-cost model from ``n_init`` runs is used.
    """
    sites = materialize(site_profiles(df))
    log_features = [log(feature) for feature in _FEATURES]
    means, stddevs = sites.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    scaled = [
        (log_feature - mean) / stddev
        for log_feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
        if stddev is not None and stddev > 1e-12
    ]
    if not scaled:
        return sites.withColumn("cluster", lit(0))
    points = sites.withColumn("features", array_to_vector(array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster"
        )
        model = kmeans.fit(points)
        # Outliers can exhaust the default two initialization steps, leaving fewer centroids than requested.
        return (
            model
            if len(model.clusterCenters()) == n_clusters
            else kmeans.setInitSteps(n_clusters).fit(points)
        )

    models = run_concurrently(df.sparkSession, fit, range(n_init))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
