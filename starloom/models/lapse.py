"""Predict customer lapse (churn): the probability of placing no order in the coming year.

A logistic regression is trained on the previous year, for which the labels are known, and then applied to
customer features as of the start of the prediction year.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import year_month_from_key, month_index
from starloom.models.holdout import DEFAULT_HOLDOUT_YEAR
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.star import CUSTOMER, join_dimensions


def predict_customer_lapse(
    spark: SparkSession, root: str, year: int = DEFAULT_HOLDOUT_YEAR
) -> DataFrame:
    """Return the lapse score and the held-out actual outcome for each customer with orders before `year`.

    If the training data lacks either class, assume that orders continue at the customer's historical rate.
    """
    is_training = F.col("year") < year
    lapsed = F.col("lapsed")
    stored = ScratchSpace(spark).write(
        _build_customer_features(Warehouse(spark, root), [year - 1, year]),
        {
            "lapsed": F.count_if(is_training & lapsed),
            "stayed": F.count_if(is_training & ~lapsed),
        },
    )
    customer_features = stored.read(spark)
    if all(stored.figures.values()):
        score = _fit_score_expression(customer_features.where(is_training))
    else:
        score = F.exp(-12 * F.col("order_days") / (F.col("months_known") + 12))
    return customer_features.where(~is_training).select(
        "customer_id", "lapsed", score.alias("lapse_score")
    )


def _fit_score_expression(training_data: DataFrame) -> Column:
    """Fit the logistic regression and return it as a column expression that supports Spark codegen."""
    features = [
        F.log1p(name)
        for name in ("order_days", "recent_order_days", "months_idle", "months_known")
    ]
    examples = training_data.select(
        array_to_vector(F.array(*features)), F.col("lapsed").cast("double")
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
        examples.toDF("features", "label")
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + F.exp(-model.intercept - sum(terms)))


def _build_customer_features(warehouse: Warehouse, years: list[int]) -> DataFrame:
    """Build customer features as of the start of each year, labelled `lapsed` if they placed no order that year."""
    order_dates = (
        warehouse.read("fact_sales").select(CUSTOMER.key, "order_date_key").distinct()
    )
    date_key = F.col("order_date_key")
    year_start_key = F.col("year") * 10000 + 101
    elapsed_months = month_index(F.col("year") * 100 + 1) - month_index(
        year_month_from_key("order_date_key")
    )
    months_ago = F.when(date_key < year_start_key, F.greatest(elapsed_months, F.lit(1)))
    return (
        join_dimensions(order_dates, warehouse, CUSTOMER, how="inner")
        .withColumn("year", F.explode(F.lit(years)))
        .groupBy("customer_id", "year")
        .agg(
            F.count(months_ago).alias("order_days"),
            F.count_if(months_ago <= 12).alias("recent_order_days"),
            F.min(months_ago).alias("months_idle"),
            F.max(months_ago).alias("months_known"),
            (
                F.count_if(
                    date_key.between(year_start_key, F.col("year") * 10000 + 1231)
                )
                == 0
            ).alias("lapsed"),
        )
        .where("order_days > 0")
    )
