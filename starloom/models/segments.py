"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_from_key
from starloom.reports.customers import aggregate_customer_totals
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

DEFAULT_AS_OF = date(2025, 1, 1)
SEED = 1

_FEATURE_COLUMNS = ("orders", "idle_days", "revenue")


def cluster_customers(
    spark: SparkSession, root: str, num_clusters: int = 5, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Assign a `cluster_id` to every customer with orders, measuring recency at `as_of`.

    The three features are log-transformed and standardised, so that a few very large accounts do not
    dominate the clusters.
    """
    warehouse = Warehouse(spark, root)
    facts = warehouse.read("fact_sales").where(
        date_from_key("order_date_key").isNotNull()
    )
    idle_days = F.greatest(
        F.datediff(F.lit(as_of), date_from_key("last_order_key")), F.lit(0)
    )
    log_features = {
        name: F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS
    }
    stored = ScratchSpace(spark).write(
        aggregate_customer_totals(facts, warehouse)
        .withColumn("idle_days", idle_days)
        .select("customer_id", *_FEATURE_COLUMNS),
        {f"{name}_mean": F.avg(value) for name, value in log_features.items()}
        | {
            f"{name}_spread": F.stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    customers = stored.read(spark)
    feature_stats = stored.figures
    scaled_features = [
        (value - feature_stats[f"{name}_mean"]) / stddev
        for name, value in log_features.items()
        if (stddev := feature_stats[f"{name}_spread"])
    ]
    if not scaled_features:
        return customers.withColumn("cluster_id", F.lit(0))
    customer_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=num_clusters, seed=SEED, maxIter=50, tol=0.01, predictionCol="cluster_id"
    )
    return k_means.fit(customer_features).transform(customer_features).drop("features")
