"""Point-in-time and change history reports over the SCD Type 2 dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_from_key, year_from_key
from starloom.functions.rows import sum_columns
from starloom.operators.joins import lookup
from starloom.operators.ordering import with_lag
from starloom.operators.periods import lookup_keys_as_of, is_valid_on
from starloom.schema import START
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.star import CUSTOMER, PRODUCT, SEGMENT, join_dimensions

DEFAULT_SNAPSHOT_DAY = date(2023, 6, 30)


def customer_snapshot_as_of(
    spark: SparkSession, root: str, day: date = DEFAULT_SNAPSHOT_DAY
) -> DataFrame:
    """Return the customer versions valid on `day`. `valid_versions` exceeds 1 where validity periods overlap."""
    warehouse = Warehouse(spark, root)
    snapshot = CUSTOMER.versions(warehouse).where(is_valid_on(F.lit(day)))
    version_counts = snapshot.groupBy("customer_id").agg(
        F.count("*").alias("valid_versions")
    )
    return join_dimensions(
        lookup(snapshot, version_counts, "customer_id"), warehouse, SEGMENT
    ).select(
        "customer_key",
        "customer_id",
        "customer_name",
        "segment_name",
        START,
        "valid_versions",
    )


def customer_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Return the old and new name and segment for every version after each customer's first."""
    warehouse = Warehouse(spark, root)
    versions = join_dimensions(CUSTOMER.versions(warehouse), warehouse, SEGMENT)
    attributes = F.struct("customer_name", "segment_key", "segment_name", START)
    name_changed = F.col("customer_name") != F.col("before.customer_name")
    segment_changed = F.col("segment_key") != F.col("before.segment_key")
    change_kind = (
        F.when(name_changed & segment_changed, "both")
        .when(name_changed, "name")
        .when(segment_changed, "segment")
        .otherwise("none")
    )
    return (
        with_lag(versions, "customer_id", START, "customer_key", attributes, "before")
        .where(F.col("before").isNotNull())
        .select(
            "customer_key",
            "customer_id",
            F.col(START).alias("changed_on"),
            F.col("before.customer_name").alias("old_name"),
            F.col("customer_name").alias("new_name"),
            F.col("before.segment_name").alias("old_segment"),
            F.col("segment_name").alias("new_segment"),
            change_kind.alias("change_kind"),
            F.datediff(START, f"before.{START}").alias("days_since_previous"),
        )
    )


def fact_point_in_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Look up the customer and product surrogate keys valid on each fact's order date, or null if none were.

    The stored keys were current at load time, which may be long after the order date. Each distinct pair of
    key and order date is resolved once, then joined back to the facts in a single join per dimension.
    """
    warehouse = Warehouse(spark, root)
    facts = warehouse.read("fact_sales").select(
        "row_id", "order_date_key", CUSTOMER.key, PRODUCT.key
    )
    result = facts
    for dimension in (CUSTOMER, PRODUCT):
        versions = dimension.versions(warehouse)
        natural_key = dimension.natural_key
        key = dimension.key
        join_keys = [key, "order_date_key"]
        key_dates = (
            facts.select(*join_keys)
            .distinct()
            .withColumn("day", date_from_key("order_date_key"))
            .dropna()
        )
        key_dates = materialize(
            lookup(key_dates, versions.select(key, natural_key), key, "inner")
        )
        as_of_keys = lookup_keys_as_of(
            key_dates, versions, natural_key, key
        ).withColumnRenamed(key, f"{key}_then")
        result = lookup(
            result,
            lookup(key_dates, as_of_keys, [natural_key, "day"], "inner").drop(
                natural_key, "day"
            ),
            join_keys,
        )
    return result


def segment_revenue_as_was_as_is(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate yearly revenue by customer segment at load time (as-was) and current segment (as-is)."""
    warehouse = Warehouse(spark, root)
    version_totals = (
        warehouse.read("fact_sales")
        .groupBy(year_from_key("order_date_key").alias("order_year"), CUSTOMER.key)
        .agg(F.count("*").alias("fact_rows"), *sum_columns("revenue"))
    )
    as_was = join_dimensions(version_totals, warehouse, CUSTOMER, SEGMENT)
    as_was = as_was.withColumnRenamed("segment_name", "segment_as_was").drop(
        "segment_key"
    )
    as_is = lookup(
        as_was, CUSTOMER.newest(warehouse, segment_key="segment_key"), "customer_id"
    )
    return (
        join_dimensions(as_is, warehouse, SEGMENT)
        .groupBy(
            "order_year", "segment_as_was", F.col("segment_name").alias("segment_as_is")
        )
        .agg(
            *sum_columns("fact_rows"),
            F.count_distinct("customer_id").alias("customers"),
            *sum_columns("revenue"),
        )
    )
