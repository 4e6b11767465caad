"""Maintain weekly revenue per category, accounting for late-arriving rows and corrections.

A correction can move an order line to another week at any time, so the current line for each row id is stored.
Subtotals are kept per hash bucket of row ids and recomputed when the bucket changes, which avoids rounding drift.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import sum_columns
from starloom.functions.text import trim_columns
from starloom.operators.upsert import FILE, FINGERPRINT, replace_rows, with_row_metadata
from starloom.schema import BIGINT, DATE, DOUBLE, STRING, columns
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.staging.sales import parsed_column, with_parsed_columns
from starloom.star import get_calendar
from starloom.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_foreach_batch,
)
from starloom.streaming.state import hash_bucket, get_bucket_partitions

TOTALS_TABLE = "weekly_revenue"
SUBTOTALS_TABLE = "weekly_revenue_subtotals"
LINES_TABLE = "weekly_revenue_lines"

_TOTALS_SCHEMA = columns(
    week_start=DATE, category=STRING, order_lines=BIGINT, revenue=DOUBLE
)
_SUBTOTALS_SCHEMA = columns(
    bucket=BIGINT, **{column.name: column.dataType for column in _TOTALS_SCHEMA}
)

# For each row id, deduplication keeps the line that sorts highest on these columns.
_PRECEDENCE_COLUMNS = ("load_date", "order_date", "sales", "discount", "category")


def stream_weekly_revenue(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order line counts and revenue per week and category in `weekly_revenue`, deduplicated by row id."""
    warehouse = Warehouse.branch(spark, root, target)
    columns_to_parse = ("order_date", "sales", "discount")
    lines_df = (
        with_parsed_columns(
            read_table_stream(spark, root, "sales_feed", pace), columns_to_parse
        )
        .select(
            "load_date",
            *trim_columns("row_id", "category"),
            *(parsed_column(name).alias(name) for name in columns_to_parse)
        )
        .dropna(subset=["row_id", "sales", "discount"])
        .where(get_calendar(warehouse).covers(F.col("order_date")))
    )
    with warehouse.transaction():
        warehouse.create(TOTALS_TABLE, _TOTALS_SCHEMA)
        warehouse.create(SUBTOTALS_TABLE, _SUBTOTALS_SCHEMA)
        warehouse.create(LINES_TABLE, lines_df.schema)
    return run_foreach_batch(
        warehouse, TOTALS_TABLE, lines_df, _update_weekly_totals, pace
    )


def _update_weekly_totals(warehouse: Warehouse, batch: DataFrame) -> None:
    buckets = _upsert_order_lines(warehouse, batch)
    week_start = F.date_sub("order_date", F.weekday("order_date"))
    recomputed_df = (
        warehouse.stored(LINES_TABLE)
        .parts(*buckets)
        .read(warehouse.spark)
        .groupBy(
            hash_bucket("row_id").alias("bucket"),
            week_start.alias("week_start"),
            "category",
        )
        .agg(
            F.count("*").alias("order_lines"),
            F.sum(F.col("sales") * (1 - F.col("discount"))).alias("revenue"),
        )
    )
    unchanged_df = warehouse.read(SUBTOTALS_TABLE).where(
        ~F.col("bucket").cast("string").isin(buckets)
    )
    warehouse.replace(SUBTOTALS_TABLE, unchanged_df.unionByName(recomputed_df))
    grouped = warehouse.read(SUBTOTALS_TABLE).groupBy("week_start", "category")
    warehouse.replace(TOTALS_TABLE, grouped.agg(*sum_columns("order_lines", "revenue")))


def _upsert_order_lines(warehouse: Warehouse, batch: DataFrame) -> list[str]:
    """Upsert incoming lines that are new or take precedence over stored ones. Return the batch's buckets."""
    line = F.struct(*_PRECEDENCE_COLUMNS)
    with ScratchSpace(warehouse.spark) as scratch:
        incoming_df = scratch.keep(
            batch.groupBy("row_id")
            .agg(F.max(line).alias("line"))
            .select("row_id", "line.*")
        )
        buckets = get_bucket_partitions(incoming_df, "row_id")
        existing_df = with_row_metadata(
            warehouse.stored(LINES_TABLE).parts(*buckets).read(warehouse.spark)
        )
        joined_df = incoming_df.join(
            existing_df.select("row_id", line.alias("counted"), FILE, FINGERPRINT),
            "row_id",
            "left",
        )
        upserts_df = scratch.keep(
            joined_df.where(F.isnull("counted") | (line > F.col("counted")))
        )
        replace_rows(
            warehouse,
            LINES_TABLE,
            upserts_df.dropna(subset=FILE),
            upserts_df.select(*batch.columns),
            hash_bucket("row_id"),
        )
    return buckets
