"""Customer value and retention reports. Customers are identified by `customer_id` across all their versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import year_month_from_key, month_index
from starloom.functions.rows import sum_columns
from starloom.operators.ordering import with_rank
from starloom.sources.warehouse import Warehouse
from starloom.star import (
    CATEGORY,
    CUSTOMER,
    PRODUCT,
    SUBCATEGORY,
    read_facts_with_dimensions,
    join_dimensions,
)

# 2 ** 13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13


def aggregate_customer_totals(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate distinct order count, first and last order date keys, revenue and profit per customer."""
    return (
        join_dimensions(facts, warehouse, CUSTOMER, how="inner")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_date_key").alias("first_order_key"),
            F.max("order_date_key").alias("last_order_key"),
            *sum_columns("revenue", "profit"),
        )
    )


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Return each customer's order count, revenue, profit, current name and revenue rank."""
    warehouse = Warehouse(spark, root)
    totals = aggregate_customer_totals(warehouse.read("fact_sales"), warehouse)
    customers = CUSTOMER.newest(warehouse, customer_name="customer_name").join(
        totals, "customer_id", "right"
    )
    return with_rank(customers, F.round("revenue", 4), "revenue_rank")


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Each customer's window partition has at most one row per month, regardless of order volume.
    """
    warehouse = Warehouse(spark, root)
    activity = warehouse.read("fact_sales").select(
        CUSTOMER.key, year_month_from_key("order_date_key").alias("month")
    )
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    return (
        join_dimensions(activity.distinct(), warehouse, CUSTOMER, how="inner")
        .select("customer_id", "month")
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count_distinct("customer_id").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def approx_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct customers per category for each month (yyyyMM) and year (yyyy00).

    Yearly estimates merge the monthly HyperLogLog sketches, so the fact table is scanned only once.
    """
    warehouse = Warehouse(spark, root)
    facts = join_dimensions(
        read_facts_with_dimensions(warehouse, CUSTOMER, how="inner"),
        warehouse,
        PRODUCT,
        SUBCATEGORY,
        CATEGORY,
    )
    month = F.col("month")
    return (
        facts.groupBy(
            "category_name", year_month_from_key("order_date_key").alias("month")
        )
        .agg(
            F.count("*").alias("fact_rows"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("buyers"),
        )
        .withColumn(
            "period_key",
            F.explode(F.array_distinct(F.array(month, month - month % 100))),
        )
        .groupBy("category_name", "period_key")
        .agg(
            *sum_columns("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )
