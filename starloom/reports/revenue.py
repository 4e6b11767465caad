"""Revenue reports by category, geography and time. All facts are used, including returns and duplicate row ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import year_month_from_key, year_from_key
from starloom.functions.rows import sum_or_zero, sum_columns, with_empty_groups
from starloom.sources.warehouse import Warehouse
from starloom.star import (
    CATEGORY,
    CITY,
    PRODUCT,
    SUBCATEGORY,
    get_calendar,
    read_facts_with_dimensions,
    join_dimensions,
)

# Prior-year revenue below half a cent is too small a base for a growth ratio.
MIN_GROWTH_BASE = 0.005
QUANTILE_ACCURACY = 2000


def revenue_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate line and order counts, quantity, sales, discounts, revenue and profit by order year and category."""
    return (
        read_facts_with_dimensions(
            Warehouse(spark, root), PRODUCT, SUBCATEGORY, CATEGORY
        )
        .groupBy(year_from_key("order_date_key").alias("order_year"), "category_name")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("order_id").alias("orders"),
            *sum_columns("quantity", "sales", "discount_amount", "revenue", "profit"),
        )
    )


def geography_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up line and order counts, revenue and profit by city, state, region and country, with a grand total."""
    geo_cols = [dimension.name_column for dimension in CITY.chain]
    geo_levels = [*(dimension.name for dimension in reversed(CITY.chain)), "total"]
    warehouse = Warehouse(spark, root)
    orders = warehouse.read("fact_sales").groupBy(CITY.key, "order_id")
    rolled_up = (
        join_dimensions(
            orders.agg(F.count("*").alias("lines"), *sum_columns("revenue", "profit")),
            warehouse,
            *reversed(CITY.chain),
        )
        .rollup(*geo_cols)
        .agg(
            F.get(F.lit(geo_levels), F.bit_count(F.grouping_id())).alias("geo_level"),
            F.sum("lines").alias("fact_rows"),
            F.count_distinct("order_id").alias("orders"),
            *sum_columns("revenue", "profit"),
        )
    )
    return (
        with_empty_groups(rolled_up, "geo_level", ["total"])
        .groupBy("geo_level", *geo_cols)
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("fact_rows", "orders")),
            *sum_columns("revenue", "profit"),
        )
    )


def aggregate_monthly_by_category(warehouse: Warehouse, measure: str) -> DataFrame:
    """Sum `measure` by category and order month, pre-aggregating facts by product version before the joins."""
    by_product = warehouse.read("fact_sales").groupBy(
        PRODUCT.key, year_month_from_key("order_date_key").alias("order_month")
    )
    return (
        join_dimensions(
            by_product.agg(*sum_columns(measure)),
            warehouse,
            PRODUCT,
            SUBCATEGORY,
            CATEGORY,
        )
        .groupBy("category_name", "order_month")
        .agg(*sum_columns(measure))
    )


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Return monthly revenue per category with year-to-date totals and a year-over-year comparison."""
    category_window = Window.partitionBy("category_name").orderBy("order_month")
    ytd_window = Window.partitionBy(
        "category_name", F.floor(F.col("order_month") / 100)
    ).orderBy("order_month")
    prior_year_revenue = F.col("revenue_year_before")
    return (
        aggregate_monthly_by_category(Warehouse(spark, root), "revenue")
        .withColumn(
            "revenue_year_before",
            F.sum("revenue").over(category_window.rangeBetween(-100, -100)),
        )
        .select(
            "category_name",
            "order_month",
            "revenue",
            F.sum("revenue").over(ytd_window).alias("year_to_date"),
            prior_year_revenue,
            F.when(
                prior_year_revenue >= MIN_GROWTH_BASE,
                F.col("revenue") / prior_year_revenue,
            ).alias("year_ratio"),
        )
    )


def sales_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Return every row of the date dimension with the line count, revenue and profit for that order date."""
    warehouse = Warehouse(spark, root)
    by_date = warehouse.read("fact_sales").groupBy(
        F.col("order_date_key").alias("date_key")
    )
    daily_totals = by_date.agg(
        F.count("*").alias("fact_rows"), *sum_columns("revenue", "profit")
    )
    return (
        get_calendar(warehouse)
        .days(spark)
        .join(daily_totals, "date_key", "left")
        .fillna(0)
    )


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per year using a mergeable sketch."""
    orders = (
        Warehouse(spark, root)
        .read("fact_sales")
        .groupBy("order_id")
        .agg(
            F.min("order_date_key").alias("first_key"), F.sum("revenue").alias("value")
        )
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return orders.groupBy(year_from_key("first_key").alias("order_year")).agg(
        F.count("*").alias("orders"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)),
    )
