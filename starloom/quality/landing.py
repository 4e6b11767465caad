"""Profiling and validation of the landing table. Each check covers all its columns in one scan."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.rows import (
    explode_records,
    record,
    explode_matching_records,
    sum_or_zero,
    with_empty_groups,
)
from starloom.functions.text import trim_columns
from starloom.schema import LANDING_COLUMNS, MAX_LENGTH, MEASURES
from starloom.sources.warehouse import Warehouse
from starloom.staging.sales import source_rows, parse_error_flags, with_parsed_columns

# Maps each required column to an id column. A value is required whenever that id is not null.
REQUIRED_WHEN_PRESENT = {
    **dict.fromkeys(("order_id", *MEASURES), "row_id"),
    "customer_name": "customer_id",
    "product_name": "product_id",
}
JOIN_COLUMNS = ("customer_id", "product_id", "postal_code", "order_id")


def landing_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile each landing column: null, blank, padded and exact distinct counts, and maximum length."""
    value, row_count = F.col("value"), F.col("rows")
    value_counts_df = (
        Warehouse(spark, root)
        .read("raw_sales")
        .unpivot([], list(LANDING_COLUMNS), "column_name", "text")
        .groupBy("column_name", F.trim("text").alias("value"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.trim("text") != F.col("text")).alias("padded"),
        )
    )
    return (
        with_empty_groups(value_counts_df, "column_name", LANDING_COLUMNS)
        .groupBy("column_name")
        .agg(
            sum_or_zero(row_count).alias("total_rows"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_values"),
            sum_or_zero(F.when(value == "", row_count)).alias("blank_values"),
            sum_or_zero("padded").alias("padded_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def stage_type_errors(spark: SparkSession, root: str) -> DataFrame:
    """Return each distinct date or number that fails to parse, with its row count and minimum row id."""
    errors = explode_matching_records(
        (condition, record(column_name=name, bad_value=F.trim(name)))
        for name, condition in parse_error_flags().items()
    )
    return (
        with_parsed_columns(source_rows(Warehouse(spark, root).read("raw_sales")))
        .select(*trim_columns("row_id"), errors)
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("source_rows"), F.min("row_id").alias("first_row_id"))
    )


def landing_constraint_violations(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Write the landing table's length and not-null constraint violations to `constraint_violations`."""

    def build_check(
        name: str, violation_type: str, condition: Column
    ) -> tuple[Column, Column]:
        return condition, record(
            column_name=name, violation=violation_type, value_length=F.length(name)
        )

    checks = [
        build_check(name, "too_long", F.length(name) > limit)
        for name, limit in MAX_LENGTH.items()
    ]
    for name, id_column in REQUIRED_WHEN_PRESENT.items():
        checks.append(
            build_check(
                name, "missing", F.col(name).isNull() & F.col(id_column).isNotNull()
            )
        )
    warehouse = Warehouse.branch(spark, root, target)
    landing_df = warehouse.read("raw_sales").select(*trim_columns(*LANDING_COLUMNS))
    warehouse.replace(
        "constraint_violations",
        landing_df.select("row_id", explode_matching_records(checks)),
    )
    return warehouse.read("constraint_violations")


def approx_hot_keys(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Find join key values that occur in at least a fraction `share` of all landing rows.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan counts only
    those candidates, so the long tail of rare values is never shuffled.
    """
    keys_df = (
        Warehouse(spark, root).read("raw_sales").select(*trim_columns(*JOIN_COLUMNS))
    )
    frequent_items = keys_df.freqItems(keys_df.columns, share / 2).first()
    candidates = explode_records(
        record(
            column_name=name,
            key_value=F.when(F.col(name).isin(values or []), F.col(name)),
        )
        for name, values in zip(keys_df.columns, frequent_items, strict=True)
    )
    return (
        keys_df.select(candidates)
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .where(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= share)
        )
    )
