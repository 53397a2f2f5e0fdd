"""Cluster-based product recommendations.

Customers are clustered by purchase history and recommended their cluster's most popular products. The cost is linear
in the number of purchases: no customer is scored against the full catalogue, and no product pairs are generated.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from tillworks.models.training import repartition_deterministically
from tillworks.operators.running import running
from tillworks.orders.facts import completed, with_order_calendar
from tillworks.session import materialize
from tillworks.vocabulary import WALK_IN_ACCOUNT

# K-means converges when no centroid moves by more than this cosine distance. Reaching the iteration limit is an error.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1000

# Sentinel ID that lets global popularity be ranked as one more cluster.
_GLOBAL_CLUSTER_ID = -1


def get_purchases_before(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the distinct pairs of known customer and catalogue product from completed orders before `cutoff`."""
    is_before_cutoff = col("order_date").cast("date") < cutoff
    past_orders = with_order_calendar(completed(orders)).filter(
        is_before_cutoff & (col("customer_id") != WALK_IN_ACCOUNT)
    )
    order_lines = items.join(products, "product_id", "left_semi").join(
        past_orders, "order_id"
    )
    return (
        order_lines.select("customer_id", "product_id")
        .distinct()
        .join(customers, "customer_id", "left_semi")
    )


def _cluster_customers(purchases: DataFrame, taste_count: int, seed: int) -> DataFrame:
    """Return each customer's cluster ID (`taste`) and number of purchased products (`bought`).

    Customers are sparse vectors with one dimension per product sold. The collected vocabulary is small relative to
    the model, whose centroids each store a value per product.
    """
    products = collect_list(col("product_id").cast("string")).alias("products")
    profiles = materialize(
        purchases.groupBy("customer_id").agg(count("*").alias("bought"), products)
    )
    vocabulary = sorted(
        row[0] for row in profiles.select(explode("products")).distinct().collect()
    )
    if not vocabulary:
        return profiles.select("customer_id", "bought", lit(0).alias("taste"))
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "products", "features"
    ).transform(profiles)
    kmeans = KMeans(
        k=taste_count, distanceMeasure="cosine", predictionCol="taste", seed=seed
    )
    kmeans.setParams(
        solver="row", initMode="random", tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
    )
    model = kmeans.fit(
        repartition_deterministically(vectors, "customer_id", profiles.count())
    )
    if model.summary.numIter == _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The tastes did not settle within {_MAX_ITERATIONS} rounds"
        )
    return materialize(
        model.transform(vectors).select("customer_id", "bought", "taste")
    )


def _rank_products_by_cluster(
    purchases: DataFrame, clusters: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank (`place`) each cluster's purchased products by buyer count in the cluster, then by overall buyer count.

    The full catalogue is ranked only once, for the global cluster.
    """
    buyer_counts = materialize(
        purchases.join(clusters, "customer_id").groupBy("product_id", "taste").count()
    )
    overall = products.select("product_id").join(
        buyer_counts.groupBy("product_id").sum("count"), "product_id", "left"
    )
    overall = overall.select(
        "product_id", (-coalesce("sum(count)", lit(0))).alias("fewer_overall")
    )
    cluster_popularity = (
        buyer_counts.join(overall, "product_id")
        .withColumn("fewer", -col("count"))
        .drop("count")
    )
    global_popularity = overall.withColumns(
        {"taste": lit(_GLOBAL_CLUSTER_ID), "fewer": lit(0)}
    )
    popularity = materialize(
        cluster_popularity.unionByName(global_popularity).withColumn("one", lit(1))
    )
    ranked = running(
        popularity, "taste", ["fewer", "fewer_overall", "product_id"], {"place": "one"}
    )
    return materialize(ranked.select("taste", "product_id", "place"))


def recommend(
    purchases: DataFrame,
    products: DataFrame,
    num_offers: int = 10,
    taste_count: int = 96,
    seed: int = 42,
) -> DataFrame:
    """Return the top `num_offers` unpurchased catalogue products, ranked, for each customer with a purchase.

    Customers are grouped into at most `taste_count` clusters. A customer who bought n products needs only the
    cluster's top n + `num_offers` as candidates. If the cluster has fewer, the global top n + `num_offers` are the
    fallback.
    """
    purchases = materialize(purchases)
    clusters = _cluster_customers(purchases, taste_count, seed)
    rankings = _rank_products_by_cluster(purchases, clusters, products)
    max_rank = col("bought") + num_offers
    fallback_customers = clusters.join(
        rankings.groupBy("taste").count(), "taste"
    ).filter(col("count") < max_rank)
    assignments = clusters.unionByName(
        fallback_customers.select(
            "customer_id", "bought", lit(_GLOBAL_CLUSTER_ID).alias("taste")
        )
    )
    offer_rank = row_number().over(Window.partitionBy("customer_id").orderBy("appeal"))
    return (
        assignments.withColumn("place", explode(sequence(lit(1), max_rank)))
        .join(rankings, ["taste", "place"])
        .groupBy("customer_id", "product_id")
        .agg(
            F.min(
                col("place")
                + when(col("taste") == _GLOBAL_CLUSTER_ID, max_rank).otherwise(0)
            ).alias("appeal")
        )
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select("customer_id", offer_rank.alias("offer_rank"), "product_id")
        .filter(col("offer_rank") <= num_offers)
    )
