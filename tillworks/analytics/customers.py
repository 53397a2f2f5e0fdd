"""Customer value, retention and identity resolution, computed from staged sales and customer accounts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    first,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from tillworks.functions.dates import month_index
from tillworks.functions.money import from_cents, to_cents
from tillworks.operators.components import connected_components
from tillworks.operators.running import exact_quantiles, running
from tillworks.operators.skew import skew_safe_join
from tillworks.sales.staging import filter_not_null, with_month_start
from tillworks.session import materialize
from tillworks.vocabulary import WALK_IN_CUSTOMER


def _filter_known_customer_sales(staged_sales: DataFrame) -> DataFrame:
    return filter_not_null(staged_sales, "sale_date").filter(
        col("customer_id") != WALK_IN_CUSTOMER
    )


def compute_customer_activity(staged_sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per known customer, as of the latest known-customer sale."""
    totals = (
        _filter_known_customer_sales(staged_sales)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_day"),
            count("*").alias("frequency"),
            F.sum(to_cents("net_revenue_ghs")).alias("net_cents"),
        )
    )
    customers = materialize(totals)
    recency = datediff(customers.agg(F.max("last_day")).scalar(), "last_day").alias(
        "recency_days"
    )
    return customers.select(
        "customer_id",
        recency,
        "frequency",
        from_cents("net_cents").alias("monetary_ghs"),
    )


def compute_rfm_scores(staged_sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to `num_buckets` by the fraction of customers with a strictly worse value.

    Values are compared against a few exact quantile boundaries, which avoids a global ranking of customers.
    """
    activity = compute_customer_activity(staged_sales)
    rfm_metrics = {
        "r_score": -col("recency_days").cast("bigint"),
        "f_score": col("frequency"),
        "m_score": (col("monetary_ghs") * 100).cast("bigint"),
    }
    metric_values = activity.withColumns(rfm_metrics).unpivot(
        [], list(rfm_metrics), "score", "merit"
    )
    probabilities = [Fraction(bucket, num_buckets) for bucket in range(1, num_buckets)]
    bounds = {
        row.score: row.quantiles
        for row in exact_quantiles(
            metric_values, "score", "merit", probabilities
        ).collect()
    }
    scores = {
        name: sum(
            ((metric > bound).cast("int") for bound in bounds.get(name, ())), lit(1)
        )
        for name, metric in rfm_metrics.items()
    }
    return activity.withColumns(scores)


def compute_cohort_retention(staged_sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by month of first purchase."""
    customer_months = with_month_start(
        _filter_known_customer_sales(staged_sales)
    ).groupBy("customer_id", "sale_month_start")
    months_since = month_index("sale_month_start") - month_index("cohort_month")
    cohort_months = (
        customer_months.agg(F.sum(to_cents("net_revenue_ghs")).alias("net_cents"))
        .withColumn(
            "cohort_month",
            F.min("sale_month_start").over(Window.partitionBy("customer_id")),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"), F.sum("net_cents").alias("net_cents")
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_months.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        from_cents("net_cents").alias("net_revenue_ghs"),
    )


def compute_running_spend(staged_sales: DataFrame) -> DataFrame:
    """Compute each sale's purchase number, days since the previous sale and cumulative spend within its account.

    The walk-in account is included and is distributed across tasks like any other hot key.
    """
    sales = filter_not_null(staged_sales, "sale_date", "customer_id").select(
        "transaction_id",
        "customer_id",
        "transaction_timestamp",
        lit(1).alias("one"),
        to_cents("net_revenue_ghs").alias("net_cents"),
    )
    running_totals = running(
        sales,
        group="customer_id",
        order=["transaction_timestamp", "transaction_id"],
        totals={"purchase_number": "one", "running_cents": "net_cents"},
        previous={"previous_time": "transaction_timestamp"},
    )
    return running_totals.select(
        "transaction_id",
        "customer_id",
        "purchase_number",
        datediff("transaction_timestamp", "previous_time").alias("days_since_previous"),
        from_cents("running_cents").alias("running_net_ghs"),
    )


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Assign each account a `person_id`: the smallest ID among accounts transitively linked by email or phone.

    Each account is linked only to the lowest-ID account with the same contact, so the edge count is linear rather
    than quadratic in the number of accounts sharing it. Blank contacts and all-zero phone numbers are ignored.
    """
    phone_digits = regexp_replace("phone", "[^0-9]+", "")
    normalised_cols = {
        "email": lower(trim("email")),
        "phone": when(col("phone").rlike("[1-9]"), phone_digits),
    }
    contacts = customers.withColumns(normalised_cols).unpivot(
        "customer_id", list(normalised_cols), "kind", "contact"
    )
    contacts = contacts.filter(col("contact") != "")
    contact_groups = contacts.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("a"), count("*").alias("accounts")
    )
    edges = skew_safe_join(
        contacts, contact_groups.filter("accounts > 1"), ["kind", "contact"]
    )
    clusters = connected_components(
        edges.select("a", col("customer_id").alias("b")).filter("a != b")
    )
    return customers.join(clusters, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("smallest", "customer_id").alias("person_id"),
        coalesce("size", lit(1)).alias("account_count"),
    )
