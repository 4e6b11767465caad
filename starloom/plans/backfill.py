"""Backfill a warehouse and its history from an archive of batches.

Loading batches one at a time would rewrite most of the fact table for each batch. Instead, many are replayed in
one pass with the same result: a version's validity period identifies the batches after which it was current, so
every member and order line is matched to the versions as of its load date, and the fact table is merged once.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.rows import sum_or_zero, sum_columns, with_empty_groups
from starloom.operators.periods import is_valid_on
from starloom.plans.facts import (
    keep_conflicts,
    keep_ledgers,
    merge_facts,
    stage_facts,
    get_staged_ids,
)
from starloom.plans.rules import BatchRejectedError
from starloom.plans.versioning import (
    get_load_dates,
    load_lookup_dimensions,
    replay_dimension,
    get_pending_load_dates,
)
from starloom.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    END,
    OPEN_END_DATE,
    STAR_TABLES,
    START,
    STRING,
    columns,
)
from starloom.session import run_concurrently
from starloom.sources.warehouse import Warehouse
from starloom.staging.results import READY, get_latest_facts
from starloom.star import (
    DIMENSIONS,
    LEAF_DIMENSIONS,
    LOOKUP_DIMENSIONS,
    Dimension,
    create_star_schema,
    union_dimension_histories,
)

log = logging.getLogger(__name__)

BATCH_LOG = columns(
    load_date=DATE,
    table_name=STRING,
    total_rows=BIGINT,
    inserted_rows=BIGINT,
    current_rows=BIGINT,
    expired_rows=BIGINT,
    revenue=DOUBLE,
)


def backfill_warehouse(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    batches_per_pass: int = 12,
) -> DataFrame:
    """Build a new warehouse from the feed's batches in date order, and return per-table metrics for each batch.

    Each pass is committed together with its `batch_log` rows. When rerun after an interruption or after new
    batches arrive, the job resumes from the first batch that is not logged.
    """
    feed_df = Warehouse(spark, root).read("sales_feed")
    warehouse = Warehouse(spark, target)
    with warehouse.transaction():
        create_star_schema(warehouse)
        warehouse.create("batch_log", BATCH_LOG)
        pending_dates = _get_pending_dates(warehouse, feed_df)
    for load_dates in batched(pending_dates, batches_per_pass):
        with warehouse.transaction():
            _replay_loads(
                warehouse,
                feed_df.where(F.col("load_date").isin(*load_dates)),
                load_dates,
            )
        log.info("the batches of %s to %s are loaded", load_dates[0], load_dates[-1])
    return warehouse.read("batch_log")


def _get_pending_dates(warehouse: Warehouse, feed_df: DataFrame) -> list[date]:
    completed_dates = get_load_dates(warehouse.read("batch_log"))
    if not completed_dates and any(
        warehouse.stored(table).paths for table in STAR_TABLES
    ):
        raise BatchRejectedError("A backfill must start from an empty warehouse.")
    return get_pending_load_dates(feed_df, completed_dates)


def _replay_loads(
    warehouse: Warehouse, batches_df: DataFrame, load_dates: Sequence[date]
) -> None:
    def replay_child_dimensions(leaf: Dimension) -> None:
        for dimension in leaf.chain[1:]:
            replay_dimension(warehouse, batches_df, dimension, load_dates)

    spark = warehouse.spark
    load_lookup_dimensions(warehouse, batches_df, LOOKUP_DIMENSIONS)
    run_concurrently(
        spark, *(partial(replay_child_dimensions, leaf) for leaf in LEAF_DIMENSIONS)
    )
    staged = stage_facts(warehouse, batches_df, load_dates)
    ready_df = get_staged_ids(warehouse, staged, READY)
    with warehouse.staging(staged):
        run_concurrently(
            spark,
            partial(
                warehouse.append,
                "batch_log",
                _build_batch_log_rows(warehouse, ready_df, load_dates),
            ),
            partial(merge_facts, warehouse, get_latest_facts(ready_df)),
            partial(keep_ledgers, warehouse, staged),
            partial(keep_conflicts, warehouse, batches_df, staged),
        )


def _build_batch_log_rows(
    warehouse: Warehouse, ready_df: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Compute each table's row counts as of each batch. Must be called before the fact table is merged.

    Each incoming fact is counted as a version that is valid until its row ID is next loaded.
    """
    existing_df = warehouse.read("fact_sales").select(
        "row_id", "revenue", F.date_sub(F.lit(load_dates[0]), 1)
    )
    next_load_date = F.lead(START).over(Window.partitionBy("row_id").orderBy(START))
    fact_versions_df = (
        ready_df.select("row_id", "fact.revenue", F.col("load_date").alias(START))
        .union(existing_df)
        .withColumns(
            {
                END: F.coalesce(next_load_date, F.lit(OPEN_END_DATE)),
                "dim_name": F.lit("sales"),
            }
        )
    )
    periods_df = (
        union_dimension_histories(warehouse, DIMENSIONS)
        .unionByName(fact_versions_df, allowMissingColumns=True)
        .groupBy(F.col("dim_name").alias("table_name"), START, END)
        .agg(F.count("*").alias("rows"), *sum_columns("revenue"))
    )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("rows")))

    load_date = F.col("load_date")
    is_fact = F.col("table_name") == "sales"
    valid_count, started_count, ended_count = map(
        count_rows_where,
        (is_valid_on(load_date), F.col(START) == load_date, F.col(END) == load_date),
    )
    return (
        with_empty_groups(
            periods_df,
            "table_name",
            [*(dimension.name for dimension in DIMENSIONS), "sales"],
        )
        .withColumn("load_date", F.explode(F.lit(list(load_dates))))
        .groupBy("load_date", "table_name")
        .agg(
            F.when(is_fact, valid_count)
            .otherwise(count_rows_where(F.col(START) <= load_date))
            .alias("total_rows"),
            F.when(is_fact, started_count - ended_count)
            .otherwise(started_count)
            .alias("inserted_rows"),
            F.when(~is_fact, valid_count).alias("current_rows"),
            F.when(~is_fact, ended_count).alias("expired_rows"),
            F.sum(F.when(is_valid_on(load_date), F.col("revenue"))).alias("revenue"),
        )
    )
