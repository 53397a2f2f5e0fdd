"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from tillworks.analytics.customers import compute_customer_activity
from tillworks.models.training import repartition_deterministically
from tillworks.session import cached, run_concurrently


def _build_kmeans(num_segments: int, seed: int) -> KMeans:
    """Build a KMeans estimator with the row solver; the default fails with fewer distinct points than segments."""
    return KMeans(
        k=num_segments,
        predictionCol="segment",
        solver="row",
        initSteps=4,
        maxIter=50,
        tol=0.01,
        seed=seed,
    )


def segment_customers(
    staged_sales: DataFrame, num_segments: int = 5, num_runs: int = 4, seed: int = 42
) -> DataFrame:
    """Return each known customer's activity and `segment`, using the lowest-cost of `num_runs` k-means runs.

    Frequency and spend are log-transformed, and all three features are standardised so that none dominates.
    """
    activity = compute_customer_activity(staged_sales)
    rfm_cols = [
        col("recency_days").cast("double"),
        log("frequency"),
        log("monetary_ghs"),
    ]
    num_customers, *moments = activity.agg(
        count("*"), *(struct(avg(x), stddev_pop(x)) for x in rfm_cols)
    ).first()
    if not num_customers:
        return activity.withColumn("segment", lit(0))
    scaled = (
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(rfm_cols, moments)
    )
    vectors = activity.withColumn("features", array_to_vector(array(*scaled)))
    with cached(
        repartition_deterministically(vectors, "customer_id", num_customers).select(
            "features"
        )
    ) as features:
        fit_jobs = [
            partial(_build_kmeans(num_segments, seed + run).fit, features)
            for run in range(num_runs)
        ]
        best_model = min(
            run_concurrently(staged_sales.sparkSession, fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(vectors).drop("features")
