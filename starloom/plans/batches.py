"""Load a complete batch from the landing table in a single transaction."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import year_from_key
from starloom.functions.rows import create_literal_df, sum_columns
from starloom.plans.facts import load_facts
from starloom.plans.rollback import begin_load
from starloom.plans.rules import DEFAULT_RULES, LoadRules
from starloom.plans.versioning import load_dimension, load_lookup_dimensions
from starloom.schema import BIGINT, STRING, columns
from starloom.session import run_concurrently
from starloom.sources.parquet import MetricValues
from starloom.sources.warehouse import Warehouse
from starloom.star import (
    LEAF_DIMENSIONS,
    LOOKUP_DIMENSIONS,
    Dimension,
    create_star_schema,
    read_facts_with_dimensions,
)

RERUN_REPORT_SCHEMA = columns(
    table_name=STRING,
    rows_after_first=BIGINT,
    changed_rows=BIGINT,
    inserted_rows=BIGINT,
)


def load_batch(
    warehouse: Warehouse,
    landing_df: DataFrame,
    load_date: date,
    rules: LoadRules = DEFAULT_RULES,
) -> dict[str, MetricValues]:
    """Atomically load landing rows into all ten dimensions and the fact table, and return per-table row counts.

    The geography, product and customer hierarchies are independent, so they load concurrently.
    """

    def load_child_dimensions(leaf: Dimension) -> dict[str, MetricValues]:
        return {
            dimension.name: load_dimension(
                warehouse, landing_df, dimension, load_date, rules
            )
            for dimension in leaf.chain[1:]
        }

    with warehouse.transaction():
        create_star_schema(warehouse)
        begin_load(warehouse, load_date)
        metrics = load_lookup_dimensions(
            warehouse,
            landing_df.withColumn("load_date", F.lit(load_date)),
            LOOKUP_DIMENSIONS,
            rules,
        )
        for hierarchy_metrics in run_concurrently(
            warehouse.spark,
            *(partial(load_child_dimensions, leaf) for leaf in LEAF_DIMENSIONS)
        ):
            metrics |= hierarchy_metrics
        metrics["sales"] = load_facts(warehouse, landing_df, load_date, rules)
    return metrics


def initial_warehouse_load(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Build a new star schema from the landing table alone, and return sales totals joined on the new keys."""
    warehouse = Warehouse(spark, target)
    load_batch(
        warehouse, Warehouse(spark, root).read("raw_sales"), load_date or date.today()
    )
    dimensions_leaf_first = (
        dimension for leaf in LEAF_DIMENSIONS for dimension in reversed(leaf.chain)
    )
    return (
        read_facts_with_dimensions(warehouse, *dimensions_leaf_first)
        .groupBy(
            year_from_key("order_date_key").alias("order_year"),
            "category_name",
            "segment_name",
            "country_name",
        )
        .agg(
            F.count("*").alias("fact_rows"),
            *sum_columns("quantity", "revenue", "profit")
        )
    )


def rerun_same_batch(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load the landing table on two consecutive load dates, and report the changes made by the second load.

    Loading a clean batch is idempotent. Cities without a postal code and members with conflicting attributes
    still cause changes.
    """
    warehouse = Warehouse.branch(spark, root, target)
    landing_df = warehouse.read("raw_sales")
    load_date = load_date or date.today()
    first_load_metrics = load_batch(warehouse, landing_df, load_date)
    second_load_metrics = load_batch(
        warehouse, landing_df, load_date + timedelta(days=1)
    )
    report_rows = (
        {
            "table_name": table_name,
            "rows_after_first": first_load_metrics[table_name]["total_rows"],
            "changed_rows": metrics[
                "updated_rows" if table_name == "sales" else "expired_rows"
            ],
            "inserted_rows": metrics["inserted_rows"],
        }
        for table_name, metrics in second_load_metrics.items()
    )
    return create_literal_df(spark, report_rows, RERUN_REPORT_SCHEMA)
