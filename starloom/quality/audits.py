"""Audits of warehouse tables. Parquet does not enforce key constraints, so they are checked after loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import named, sum_or_zero, union_all, with_empty_groups
from starloom.operators.joins import lookup
from starloom.operators.periods import group_by_start_date
from starloom.schema import DATE_COLUMNS, FACT_COLUMNS, START
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.staging.sales import DIMENSION_JOIN_KEYS
from starloom.star import (
    CHILD_DIMENSIONS,
    DIMENSIONS,
    get_calendar,
    union_dimension_histories,
)


def summarize_facts(facts: DataFrame) -> DataFrame:
    """Return one row with the fact count, total revenue and profit, and earliest and latest order date keys."""
    return facts.agg(
        F.count("*").alias("total_rows"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.min("order_date_key").alias("earliest_order"),
        F.max("order_date_key").alias("latest_order"),
    )


def fact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the fact table. An empty table yields a row count of 0 and nulls for the other metrics."""
    return summarize_facts(Warehouse(spark, root).read("fact_sales"))


def dimension_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count total versions, current versions and distinct members for each of the ten dimensions."""
    versions = union_dimension_histories(Warehouse(spark, root), DIMENSIONS)
    return (
        with_empty_groups(
            versions, "dim_name", [dimension.name for dimension in DIMENSIONS]
        )
        .groupBy("dim_name")
        .agg(
            F.count("is_current").alias("total_rows"),
            F.count_if("is_current").alias("current_rows"),
            F.count_distinct("natural_key").alias("members"),
        )
    )


def scd2_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find members with history gaps, overlaps or zero-length versions, or without exactly one current version.

    When several periods share a start date, the first is compared with earlier periods and the rest
    count as overlaps.
    """
    key_columns = ["dim_name", "natural_key"]
    versions = union_dimension_histories(
        Warehouse(spark, root), CHILD_DIMENSIONS
    ).where(F.col("natural_key").isNotNull())
    counts = F.count("*").alias("versions"), F.count_if("is_current").alias(
        "current_versions"
    )
    periods = F.col("periods")
    start = F.col(START)
    covered_until = F.col("covered_until")
    overlaps = F.when(start < covered_until, periods).otherwise(
        F.greatest(periods - 1, F.lit(0))
    )
    return (
        group_by_start_date(versions, key_columns, *counts)
        .groupBy(*key_columns)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("current_versions").alias("current_versions"),
            F.sum(F.col("versions") - periods).alias("empty_versions"),
            F.sum(overlaps).alias("overlap_count"),
            F.count_if((periods > 0) & (start > covered_until)).alias("gap_count"),
        )
        .where(
            "current_versions != 1 OR empty_versions + overlap_count + gap_count > 0"
        )
    )


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count rows whose parent is missing or no longer current, for each of the twelve foreign keys.

    All key columns are counted per value in one aggregation, so the single join has one row per key on
    each side.
    """
    warehouse = Warehouse(spark, root)
    facts = warehouse.read("fact_sales").withColumn("is_current", F.lit(True))
    versions = {dimension: dimension.versions(warehouse) for dimension in DIMENSIONS}
    date_dimension = (
        get_calendar(warehouse).days(spark).withColumn("is_current", F.lit(True))
    )
    date_keys = [f"{name}_key" for name in DATE_COLUMNS]

    child_dimensions = {
        dimension.parent.key: dimension for dimension in CHILD_DIMENSIONS
    }
    children = {column: versions[dim] for column, dim in child_dimensions.items()}
    children |= dict.fromkeys(
        [*(dimension.key for dimension in DIMENSION_JOIN_KEYS), *date_keys], facts
    )
    parents = {dimension.key: df for dimension, df in versions.items()}
    parents |= {
        column: date_dimension.withColumnRenamed("date_key", column)
        for column in date_keys
    }

    def union_keys(tables: dict[str, DataFrame]) -> DataFrame:
        return union_all(
            df.select(
                *named({"key_column": column, "key": F.col(column)}), "is_current"
            )
            for column, df in tables.items()
        )

    key_counts = union_keys(children).groupBy("key_column", "key")
    key_counts = key_counts.agg(
        F.count("*").alias("rows"), F.count_if("is_current").alias("live_rows")
    )
    joined = with_empty_groups(
        key_counts.join(union_keys(parents), ["key_column", "key"], "left"),
        "key_column",
        children,
    )
    table_name_cases = (
        F.when(F.col("key_column") == column, dim.table)
        for column, dim in child_dimensions.items()
    )
    return joined.groupBy(
        F.coalesce(*table_name_cases, F.lit("fact_sales")).alias("table_name"),
        "key_column",
    ).agg(
        sum_or_zero("rows").alias("child_rows"),
        sum_or_zero(F.when(F.col("is_current").isNull(), F.col("rows"))).alias(
            "missing_rows"
        ),
        sum_or_zero(F.when(~F.col("is_current"), F.col("live_rows"))).alias(
            "stale_rows"
        ),
    )


def fact_duplicate_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Report duplicate row ids in the fact table and the excess revenue the duplicates add.

    Duplicate ids are found by scanning only the id column. Only their rows are then compared on all columns.
    """
    facts = Warehouse(spark, root).read("fact_sales")
    duplicate_ids = materialize(
        facts.groupBy("row_id").count().where("count > 1").select("row_id")
    )
    variants = (
        lookup(facts, duplicate_ids, "row_id", "semi").groupBy(*FACT_COLUMNS).count()
    )
    row_count = F.sum("count")
    return variants.groupBy("row_id").agg(
        row_count.alias("copies"),
        F.count("*").alias("variants"),
        F.count_distinct("customer_key").alias("customer_keys"),
        F.count_distinct("product_key").alias("product_keys"),
        (F.sum(F.col("revenue") * F.col("count")) / row_count * (row_count - 1)).alias(
            "surplus_revenue"
        ),
    )
