"""Order return risk prediction."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    log2,
    lower,
    rint,
    struct,
    trim,
    when,
)

from tillworks.orders.facts import with_line_profit, has_status, with_order_calendar
from tillworks.session import checkpoint_df, materialize
from tillworks.vocabulary import COMPLETED, RETURNED

_CATEGORICAL_FEATURES = ["payment_method", "delivery_region", "main_category"]
_NUMERIC_FEATURES = ["log_lines", "log_value", "top_discount", "mean_discount"]

# Discounts are rounded to steps of this many basis points.
_DISCOUNT_STEP = 250


def _log_bucket(amount: Column) -> Column:
    """Bucket `amount` on a log scale, with two buckets per doubling."""
    return rint(log2(greatest(amount, lit(1))) * 2)


def _log_scale_discount(discount_bps: Column) -> Column:
    """Log-scale a discount so that write-offs and data entry errors stay distinct without dominating the fit."""
    return asinh(rint(discount_bps / _DISCOUNT_STEP))


def _build_order_features(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the features available at order time, plus the `was_returned` label."""
    item_features = (
        with_line_profit(items, products)
        .groupBy("order_id")
        .agg(
            F.max(struct("gross_cents", "category"))["category"].alias("main_category"),
            _log_bucket(count("*")).alias("log_lines"),
            _log_bucket(F.sum("gross_cents")).alias("log_value"),
            _log_scale_discount(F.max("discount_points")).alias("top_discount"),
            _log_scale_discount(avg("discount_points")).alias("mean_discount"),
        )
    )
    label = when(has_status(RETURNED), True).when(has_status(COMPLETED), False)
    enriched_orders = with_order_calendar(orders).join(
        item_features, "order_id", "left"
    )
    return enriched_orders.select(
        "order_id",
        col("order_date").cast("date").alias("order_day"),
        label.alias("was_returned"),
        *(
            concat_ws("=", lit(name), lower(trim(name))).alias(name)
            for name in _CATEGORICAL_FEATURES
        ),
        *(coalesce(name, lit(0.0)).alias(name) for name in _NUMERIC_FEATURES),
    )


def _build_pipeline() -> Pipeline:
    """Build the logistic regression pipeline. Categories are one-hot encoded; unseen values get zero weight."""
    index_cols = [f"{name}_number" for name in _CATEGORICAL_FEATURES]
    onehot_cols = [f"{name}_flags" for name in _CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_FEATURES,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=False),
        VectorAssembler(
            inputCols=[*onehot_cols, *_NUMERIC_FEATURES], outputCol="features"
        ),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages)


def predict_return_risk(
    orders: DataFrame, items: DataFrame, products: DataFrame, score_from: date
) -> DataFrame:
    """Predict return probabilities from `score_from` onwards, using logistic regression trained on earlier orders.

    Features are bucketed and identical examples are aggregated into weighted rows, so training cost does not grow
    with order volume. If the training data lacks either class, every order gets the smoothed historical return rate.
    """
    features = materialize(_build_order_features(orders, items, products))
    training = features.filter(
        (col("order_day") < score_from) & col("was_returned").isNotNull()
    )
    weighted_examples = checkpoint_df(
        training.groupBy(
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
            col("was_returned").cast("int").alias("label"),
        ).count()
    )
    label_counts = Counter(
        dict(weighted_examples.groupBy("label").sum("count").collect())
    )
    holdout = features.filter(col("order_day") >= score_from)
    if len(label_counts) == 2:
        holdout = _build_pipeline().fit(weighted_examples).transform(holdout)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((label_counts[1] + 1) / (label_counts.total() + 2))
    return holdout.select(
        "order_id", "was_returned", probability.alias("return_probability")
    )
