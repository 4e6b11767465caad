"""Forecast a year of monthly demand per category as a linear trend times a seasonal index."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.functions.rows import sum_or_zero
from starloom.models.holdout import DEFAULT_HOLDOUT_YEAR
from starloom.reports.revenue import aggregate_monthly_by_category
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

# Half-life of the exponential decay used to weight past months.
HALF_LIFE_MONTHS = 60


def forecast_category_demand(
    spark: SparkSession, root: str, year: int = DEFAULT_HOLDOUT_YEAR
) -> DataFrame:
    """Return forecast and actual monthly quantities per category for `year`, trained on earlier years."""
    monthly_sales = aggregate_monthly_by_category(
        Warehouse(spark, root), "quantity"
    ).dropna(subset="category_name")
    return forecast_year(materialize(monthly_sales), year)


def forecast_year(monthly_sales: DataFrame, year: int) -> DataFrame:
    """Forecast from rows of (`category_name`, `order_month`, `quantity`), using all history.

    The slope is the weighted mean year-over-year change, which is unaffected by seasonality. The seasonal
    index is shared by all categories, because a few years of one category are too noisy to estimate twelve
    factors. Each window partition holds one row per month.
    """
    start_month = year * 100 + 1
    month = F.col("month")
    quantity = F.col("quantity")
    category_window = Window.partitionBy("category_name")
    is_history = month < 0
    weight = F.when(is_history, F.pow(2, month / HALF_LIFE_MONTHS))

    def weighted_mean(value: Column) -> Column:
        total_weight = F.sum(F.when(value.isNotNull(), weight)).over(category_window)
        return F.try_divide(F.sum(value * weight).over(category_window), total_weight)

    prior_year_quantity = F.sum(quantity).over(
        category_window.orderBy(month).rangeBetween(-12, -12)
    )
    series = _build_monthly_series(monthly_sales, start_month).withColumn(
        "change", quantity - prior_year_quantity
    )
    level, mean_month, yoy_change = map(
        weighted_mean, (quantity, month, F.col("change"))
    )
    series = series.withColumns(
        {
            "trend": F.greatest(
                level + F.coalesce(yoy_change, F.lit(0)) / 12 * (month - mean_month),
                F.lit(0),
            ),
            "season": F.pmod(month, F.lit(12)),
        }
    )
    seasonal_index = F.try_divide(
        F.sum(quantity * weight), F.sum(F.col("trend") * weight)
    )
    seasonality = (
        series.where(is_history).groupBy("season").agg(seasonal_index.alias("index"))
    )
    return (
        series.where(~is_history)
        .join(seasonality, "season", "left")
        .select(
            "category_name",
            (month + start_month).alias("order_month"),
            quantity.alias("actual_quantity"),
            F.greatest(F.col("trend") * F.coalesce("index", F.lit(1)), F.lit(0)).alias(
                "forecast_quantity"
            ),
        )
    )


def _build_monthly_series(monthly_sales: DataFrame, start_month: int) -> DataFrame:
    """Return the quantity per `month` offset from `start_month`, for categories with sales before it.

    Months in which a category has no facts are zero-filled. Past months with no facts in any category are
    dropped as missing data, so that one misdated fact does not add decades of zeros.
    """
    order_month = F.col("order_month")
    month = F.col("month")
    is_valid_month = (order_month % 100).between(1, 12)
    sales = monthly_sales.withColumn(
        "month",
        F.when(
            is_valid_month, month_index(order_month) - month_index(F.lit(start_month))
        ),
    )
    observed_months = sales.groupBy("month").agg(F.count("*").alias("categories"))
    return (
        sales.where(order_month < start_month)
        .groupBy("category_name")
        .agg(
            F.explode(F.sequence(F.coalesce(F.min(month), F.lit(0)), F.lit(11))).alias(
                "month"
            )
        )
        .join(observed_months, "month", "left")
        .where((month >= 0) | F.isnotnull("categories"))
        .join(sales, ["category_name", "month"], "left")
        .groupBy("category_name", "month")
        .agg(sum_or_zero("quantity").alias("quantity"))
    )
