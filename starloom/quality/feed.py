"""Checks for late-arriving, resent and corrected rows in the sales feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index, year_month
from starloom.functions.rows import record, explode_matching_records
from starloom.functions.text import parse_date, trim_columns
from starloom.schema import LANDING_COLUMNS
from starloom.sources.warehouse import Warehouse
from starloom.staging.sales import source_rows
from starloom.star import get_calendar


def late_rows_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Count distinct and previously seen row ids per batch and order month."""
    warehouse = Warehouse(spark, root)
    order_date = F.col("ordered")
    feed_df = (
        source_rows(warehouse.read("sales_feed"))
        .withColumn("ordered", parse_date(F.trim("order_date")))
        .select(
            *trim_columns("row_id"),
            "load_date",
            F.when(
                get_calendar(warehouse).covers(order_date), year_month(order_date)
            ).alias("order_month"),
        )
    )
    # Existing facts have no load date, so they sort first. Each window partition has at most one row per
    # batch and month.
    existing_ids_df = warehouse.read("fact_sales").select("row_id")
    occurrences_df = feed_df.unionByName(
        existing_ids_df, allowMissingColumns=True
    ).distinct()
    is_resent = (
        F.rank().over(
            Window.partitionBy("row_id").orderBy(F.asc_nulls_first("load_date"))
        )
        > 1
    )
    months_behind = month_index(year_month(F.col("load_date"))) - month_index(
        F.col("order_month")
    )
    return (
        occurrences_df.withColumn("resent", is_resent)
        .where(F.col("order_month").isNotNull())
        .groupBy("load_date", "order_month")
        .agg(F.count("*").alias("row_ids"), F.count_if("resent").alias("resent_ids"))
        .withColumn("months_behind", months_behind)
    )


def feed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Return the column-level changes between consecutive versions of each order line in the feed.

    Conflicting versions of a line within a batch are ignored, so each window partition has at most one row
    per batch.
    """
    value_columns = [name for name in LANDING_COLUMNS if name != "row_id"]
    order_line = F.struct(*trim_columns(*value_columns))
    previous_version = F.lag(F.struct("load_date", "line")).over(
        Window.partitionBy("row_id").orderBy("load_date")
    )
    corrected_df = (
        source_rows(Warehouse(spark, root).read("sales_feed"))
        .groupBy(*trim_columns("row_id"), "load_date")
        .agg(F.min(order_line).alias("line"), F.max(order_line).alias("greatest"))
        .where(F.col("line") == F.col("greatest"))
        .withColumn("earlier", previous_version)
        .where(F.col("line") != F.col("earlier.line"))
    )
    value_pairs = {
        name: (F.col(f"earlier.line.{name}"), F.col(f"line.{name}"))
        for name in value_columns
    }
    previous_load_date = F.col("earlier.load_date")
    changes = explode_matching_records(
        (
            ~old.eqNullSafe(new),
            record(
                column_name=name,
                previous_load_date=previous_load_date,
                old_value=old,
                new_value=new,
            ),
        )
        for name, (old, new) in value_pairs.items()
    )
    return corrected_df.select("row_id", "load_date", changes)
