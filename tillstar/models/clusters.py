"""Segment customers by clustering on behaviour instead of using fixed score thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.history import with_features
from tillstar.operators.rfm import customer_rfm
from tillstar.sources.scratch import materialize
from tillstar.star import Star

MEASURES = ("recency_days", "frequency", "monetary")


def customer_clusters(star: Star, n_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Cluster customers with k-means on standardised log recency, frequency and monetary value."""
    customers = materialize(
        customer_rfm(star).select("customer_id", *MEASURES, "rfm_segment")
    )
    log_exprs = [f"log1p(greatest(double({measure}), 0))" for measure in MEASURES]
    stats = customers.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    features = [
        f"({expr} - {mean!r}D) / {stddev!r}D"
        for expr, (mean, stddev) in zip(log_exprs, stats)
        if stddev
    ]
    if not features:
        return customers.withColumn("cluster", F.lit(0))
    customer_features = with_features(customers, features)
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=60, tol=0.01, predictionCol="cluster"
    ).fit(customer_features)
    return model.transform(customer_features).drop("features")
