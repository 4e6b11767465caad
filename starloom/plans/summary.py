"""Aggregate table of monthly sales per product, refreshed incrementally by month from the fact table."""

import hashlib
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import year_month_from_key
from starloom.functions.rows import sum_or_zero, sum_columns
from starloom.operators.tasks import repartition_by_row_count
from starloom.plans.facts import OUTSIDE_CALENDAR, load_facts
from starloom.sources.parquet import Stored, part_name, surplus_rows
from starloom.sources.warehouse import Warehouse
from starloom.star import PRODUCT, get_calendar, join_dimensions

SUMMARY_TABLE = "sales_summary"

_GROUP = ("order_month", "product_id")
_SUMMARISED_FACT = f"{SUMMARY_TABLE}.fact"


def refresh_sales_summary(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Upsert landing rows into the fact table, refresh `sales_summary`, and return before/after totals per group.

    Only months with changed facts are recomputed. If the summary is missing, or stale because another job changed
    the fact table, it is fully rebuilt first.
    """
    warehouse = Warehouse.branch(spark, root, target)
    with warehouse.transaction():
        old_facts = warehouse.stored("fact_sales")
        if warehouse.note(_SUMMARISED_FACT) != _fingerprint(old_facts):
            warehouse.replace(
                SUMMARY_TABLE, _write_summary(warehouse, old_facts.read(spark))
            )
        old_summary = warehouse.read(SUMMARY_TABLE)
        load_facts(warehouse, warehouse.read("raw_sales"), load_date or date.today())
        _refresh_changed_months(warehouse, old_facts)
        warehouse.set_note(
            _SUMMARISED_FACT, _fingerprint(warehouse.stored("fact_sales"))
        )

    old_summary = old_summary.select(
        *_GROUP,
        *(F.col(name).alias(f"{name}_before") for name in ("fact_rows", "revenue")),
    )
    combined = warehouse.read(SUMMARY_TABLE).unionByName(
        old_summary, allowMissingColumns=True
    )
    return combined.groupBy(*_GROUP).agg(
        *(sum_or_zero(name).alias(name) for name in combined.columns[len(_GROUP) :])
    )


def _refresh_changed_months(warehouse: Warehouse, old_facts: Stored) -> None:
    spark = warehouse.spark
    facts = warehouse.stored("fact_sales")
    summary = warehouse.stored(SUMMARY_TABLE)
    month = _partition(warehouse, year_month_from_key("order_date_key"))
    changed_rows = surplus_rows(spark, old_facts, facts, month=month)
    months = [name for (name,) in changed_rows.select("month").distinct().collect()]
    if months:
        unchanged_months = set(map(part_name, facts.paths)) - {
            *months,
            str(OUTSIDE_CALENDAR),
            None,
        }
        refreshed = _write_summary(
            warehouse,
            (facts - facts.parts(*unchanged_months))
            .read(spark)
            .where(month.isin(months)),
        )
        warehouse.replace(SUMMARY_TABLE, summary - summary.parts(*months) + refreshed)


def _write_summary(warehouse: Warehouse, facts: DataFrame) -> Stored:
    """Aggregate facts by month and product, and write the result partitioned by month.

    The distinct order count keeps about one entry of aggregation state per fact. Including `order_id` in the
    repartition key spreads large groups across tasks.
    """
    sales = join_dimensions(facts, warehouse, PRODUCT).withColumn(
        "order_month", year_month_from_key("order_date_key")
    )
    grouped = repartition_by_row_count(
        sales, facts.count(), *_GROUP, "order_id"
    ).groupBy(*_GROUP)
    counts = F.count("*").alias("fact_rows"), F.count_distinct("order_id").alias(
        "orders"
    )
    summary = grouped.agg(*counts, *sum_columns("quantity", "revenue", "profit"))
    return warehouse.write_partitions(
        SUMMARY_TABLE, summary, _partition(warehouse, F.col("order_month"))
    )


def _partition(warehouse: Warehouse, month: Column) -> Column:
    calendar = get_calendar(warehouse)
    is_in_calendar = month.between(
        int(f"{calendar.first:%Y%m}"), int(f"{calendar.last:%Y%m}")
    )
    return F.when(is_in_calendar, month).otherwise(OUTSIDE_CALENDAR).cast("string")


def _fingerprint(stored: Stored) -> str:
    """Hash the file paths. Files are immutable, so their paths identify their content."""
    return hashlib.sha256("\n".join(stored.paths).encode()).hexdigest()
